"""Small tables for the text operators, odd rows included."""

import pytest


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up texts: copies, near copies, ties, empty, blank and null ones, and a very long one."""
    import random

    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(400)]
    prose = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 120))) for _ in range(40)]
    passage = " ".join(rng.choices(vocabulary, k=60))
    long = " ".join(rng.choices(vocabulary, k=30_000))
    texts = [
        *prose,
        *prose[:6],
        prose[7] + " changed",
        prose[8] + " " + passage,
        passage + "\n" + prose[9],
        "The " + passage + " end",
        passage.upper(),
        "same " * 300,
        "same " * 40,
        None,
        "",
        " \t\n ",
        None,
        long,
        long + " tail",
        "Über ǅ   naïve word \x00 \x1c x",
        "日本語 テキスト 🎈",
    ]
    return list(enumerate(texts))


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The texts in a table whose extra columns clash with names of results."""
    rows = [(i, t, "en", i % 3, 7, "x") for i, t in odd_texts]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words int, score int, id string").repartition(5)
