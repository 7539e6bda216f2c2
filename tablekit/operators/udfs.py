"""User-defined functions for the cases that call for user code.

Each factory defines its worker function inside itself, so the function is pickled
by value and executors need not import this package.  Scalar functions use Arrow
batches; built-in expressions remain the faster choice where one exists.
"""


from pyspark.sql import functions as F


def job_label_udf(labels: dict[str, str] | None = None, default: str = "unknown"):
    """Arrow-batched user function from job text to a label; NULL gets ``default``."""
    table = dict(labels or {"student": "poor", "teacher": "better"})

    def label(job):
        return table.get(job, default) if job is not None else default

    return F.udf(label, "string", useArrow=True)


def volume_udf():
    """Pandas user function of three doubles: their product, NULL when any is NULL."""
    import pandas as pd

    def volume(w: pd.Series, h: pd.Series, d: pd.Series) -> pd.Series:
        return w * h * d

    return F.pandas_udf(volume, "double")


def token_udtf(sep: str = " "):
    """Table function from a line to one row per token, empty tokens kept.

    Arrow-optimized, so lines reach Python and tokens return in batches.
    """
    from pyspark.sql.functions import udtf

    @udtf(returnType="word: string", useArrow=True)
    class Tokens:
        def eval(self, line):
            if line is None:
                return
            for piece in line.split(sep):
                yield (piece,)

    return Tokens
