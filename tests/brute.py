"""Plain-Python versions of the jobs, for checking results on small tables."""

from __future__ import annotations

import csv
import io
import os
import re

import pyarrow.parquet as pq


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def jvm_split(s: str, sep: str) -> list[str]:
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def int32_any_digits(s: str | None):
    if s is None or not re.fullmatch(r"[+-]?\d+", s):
        return None
    n = int(s)
    return n if -(2**31) <= n < 2**31 else None


def lenient_people(folder: str) -> list[tuple]:
    out = []
    for r in table(folder, "person_lines"):
        v = r["value"][:-1] if r["value"].endswith("\r") else r["value"]
        p = jvm_split(v, ",")
        if len(p) >= 4:
            continue
        name = p[0] if len(p) > 0 else ""
        age = int32_any_digits(p[1]) if len(p) > 1 else None
        job = p[2] if len(p) > 2 else ""
        out.append((name, 0 if age is None else age, job))
    return out


def characters(folder: str) -> list[tuple]:
    out = []
    for r in table(folder, "character_lines"):
        if r["line_no"] == 1:
            continue
        f = next(csv.reader(io.StringIO(r["value"]), delimiter=";", quotechar='"'))
        f = [None if x == "" else x for x in f]
        out.append((f[0], None if f[1] is None else int(f[1]), None if f[2] is None else int(f[2]), *f[3:7]))
    return out


def friend_edges(folder: str) -> set[tuple[str, str]]:
    edges = set()
    for r in table(folder, "friendships"):
        if r["friends"] is None:
            continue
        for piece in r["friends"].split(","):
            p = piece.strip(" ")
            if p:
                edges.add((r["name"], p))
    return edges


def prose_tokens(folder: str) -> list[str]:
    return [t for r in table(folder, "prose_lines") for t in r["value"].split(" ")]
