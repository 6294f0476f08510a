"""Tests for the corpus queries and pipeline on the sample corpus."""

import hashlib
import os
import shutil
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from feedlens.llm import queries
from feedlens.llm.corpus import TOKENIZER_FILE, Corpus
from feedlens.plans.workspace import materialize
from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted, words
from tests.support import assert_rows, table


def read(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def write_corpus(data_dir, *texts):
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        data_dir / "documents.parquet",
    )
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.near_copy_groups, queries.NEAR_COPY_GROUPS_SQL),
        (queries.embedding_groups, queries.EMBEDDING_GROUPS_SQL),
    ],
    ids=["near copies", "embeddings"],
)
def test_duplicate_groups_match_reference_sql(spark, sample_dir, query, sql):
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.register(name, read(sample_dir, name))
    assert_rows(query(spark, sample_dir), connection.execute(sql).fetchall())


def test_license_report_matches_hand_computed_values(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, "Under CC BY-NC 4.0 or the MIT License; cc by.", None
    )
    expected = [
        (0, 12, 2, 1, 10, "cc-by", "cc-by,cc-by-nc,mit", 0.8),
        (1, 0, 0, None, None, "", "", 0.0),
    ]
    assert_rows(queries.license_report(spark, data_dir), expected)


def test_secret_report_matches_hand_computed_values(spark, tmp_path):
    # Both keys are fake.
    data_dir = write_corpus(
        tmp_path, f"🙂 token={'ab12' * 6} q7Zp2LxV9mKd4TnB8sYc1RwH", None
    )
    pattern_spans = "assign:2:32,hex:8:32"
    expected = [
        (0, 1, 0, 1, sha256(pattern_spans), f"{pattern_spans},entropy_base64:33:57"),
        (1, 0, 0, 0, sha256(""), ""),
    ]
    assert_rows(queries.secret_report(spark, data_dir), expected)


def test_token_digests_match_reference_tokenizer(spark, sample_dir):
    reference_tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE)
    )
    docs = read(sample_dir, "documents").to_pydict()
    expected = [
        (
            doc_id,
            len(encoded.ids),
            sha256(",".join(map(str, encoded.ids))),
            sha256(text),
        )
        for doc_id, text, encoded in zip(
            docs["doc_id"], docs["text"], reference_tokenizer.encode_batch(docs["text"])
        )
    ]
    assert_rows(queries.token_round_trip(spark, sample_dir), expected)


def test_predicts_held_out_quality_without_label_leakage(spark, sample_dir, tmp_path):
    labels = read(sample_dir, "labels").to_pylist()
    held_out = {
        row["doc_id"]: row["quality"]
        for row in labels
        if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    }
    rows = collect_sorted(queries.quality_scores(spark, sample_dir))
    held_out_rows = [row for row in rows if row.doc_id in held_out]
    assert all(row.held_out for row in held_out_rows)
    assert (
        np.mean([row.predicted == held_out[row.doc_id] for row in held_out_rows]) > 0.95
    )

    flipped_labels = [
        row | {"quality": row["quality"] ^ (row["doc_id"] in held_out)}
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    shutil.copy(f"{sample_dir}/documents.parquet", tmp_path)
    rescored_rows = collect_sorted(queries.quality_scores(spark, str(tmp_path)))
    assert [row.score for row in rescored_rows] == pytest.approx(
        [row.score for row in rows], abs=1e-6
    )


def test_each_stage_transforms_previous_stage_output(spark, sample_dir):
    docs = Corpus(spark, sample_dir).documents
    edge_case_rows = [
        (10**6 + i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2 + [(None,) * 5]
    docs = docs.union(table(spark, docs.schema, edge_case_rows)).selectExpr(
        "*", "'own' AS toxic", "1 AS redacted"
    )
    input_dtypes, stage_outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, sample_dir))
        stage_outputs.append(docs.collect())
    non_toxic, deduplicated, redacted, mixed, encoded = stage_outputs

    retained_ids = {row.doc_id for row in non_toxic}
    outcomes = Counter(
        (row["toxic"], row["doc_id"] in retained_ids)
        for row in read(sample_dir, "labels").to_pylist()
    )
    assert (
        outcomes[0, False] <= 0.01 * outcomes[0, True]
        and outcomes[1, True] <= 0.2 * outcomes[1, False]
    )

    non_blank = [row.text for row in deduplicated if words(row.text)]
    assert len(set(non_blank)) == len(non_blank) and 0.8 * len(non_toxic) < len(
        deduplicated
    ) < len(non_toxic)

    changed = set(redacted) - set(deduplicated)
    assert len(redacted) == len(deduplicated) and changed
    assert all(
        "[SECRET]" in row.text and row.n_chars == len(row.text) for row in changed
    )

    budget = sum(len(words(row.text)) for row in redacted)
    assert sum(len(words(row.text)) for row in mixed) == pytest.approx(
        budget, abs=len({row.source for row in mixed})
    )
    assert max(Counter(row.doc_id for row in mixed).values()) <= 3

    assert Counter(row.doc_id for row in encoded) == Counter(
        row.doc_id for row in mixed
    )
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in encoded)


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.url_verdicts,
        queries.quality_rule_verdicts,
        queries.quality_scores,
    ],
)
def test_empty_corpus_returns_no_rows(spark, sample_dir, tmp_path, query):
    for name in ("documents", "labels", "pages"):
        pq.write_table(read(sample_dir, name).slice(0, 0), tmp_path / f"{name}.parquet")
    assert not query(spark, str(tmp_path)).collect()
