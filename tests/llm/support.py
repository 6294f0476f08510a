"""Synthetic documents and pure-Python reference implementations for the corpus tests."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession

from tests.support import table

VOCABULARY = [
    "".join(random.Random(seed).choices("aeioudnrstlm", k=2 + seed % 7))
    for seed in range(3000)
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Tab\tand  two spaces,\r\nno\u00a0break\u2003and\x1cseparator\x00null",
    "ÉCOLE école İstanbul straße 日本語 🙂🙂 e\u0301",
    "x" * 50_000,
    "again and " * 20_000,
]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, length: int) -> list[str]:
    return [VOCABULARY[int(len(VOCABULARY) ** rng.random()) - 1] for _ in range(length)]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, "doc_id long, text string", enumerate(texts))


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list[Row]:
    return sorted(df.collect(), key=lambda row: row[key])


def min_id_per_component(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {vertex: vertex for vertex in ids}

    def find_root(vertex: int) -> int:
        while parent[vertex] != vertex:
            vertex = parent[vertex]
        return vertex

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {vertex: find_root(vertex) for vertex in parent}
