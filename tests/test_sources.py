"""Tests for readers and writers. All input lines, including the malformed ones, are synthetic."""

import itertools
import tempfile
from datetime import datetime

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlens import schemas
from feedlens.sources import delimited, feed, quoted
from feedlens.sources.filesystem import ManagedDirectory
from feedlens.sources.lines import read_lines, write_lines
from feedlens.sources.sinks import BatchTable, write_table
from tests.support import assert_rows, lines, table, write_file


def test_read_lines_supports_single_file_and_nested_directories(spark, tmp_path):
    file_path = write_file(tmp_path / "a" / "one.csv", "x", "", " y ")
    write_file(tmp_path / "b" / "two.csv", "ã")
    assert_rows(read_lines(spark, file_path), [("x",), ("",), (" y ",)])
    assert read_lines(spark, str(tmp_path)).count() == 4


def test_scan_keeps_every_line(spark):
    raw = lines(spark, "1,hi", "", ' 2,"a,b",,,,,,, TRUE\t,null,1.5,+7,pt,extra')
    scanned = delimited.scan(raw, schemas.RAW_TWEETS)
    shifted_row = (" 2", '"a', 'b"', *[None] * 6, True, "null", None, 7, "pt")
    assert_rows(scanned, [("1", "hi", *[None] * 12), (None,) * 14, shifted_row])


def test_validate_fills_blanks_with_defaults_and_ignores_extra_fields(spark):
    raw = lines(spark, "1,hi,d,,,,7,,,,,,,pt", ", a ,d,,,, -7\x01,,,TRUE, ,+0,0,,x")
    result = delimited.validate(raw, schemas.TWEETS)
    assert_rows(
        result.accepted,
        [
            (1, "hi", "d", "", "", "", 7, "", 0, False, 0, 0, 0, "pt"),
            (0, " a ", "d", "", "", "", -7, "", 0, True, 0, 0, 0, ""),
        ],
    )
    assert result.rejected.isEmpty()


def test_validate_reports_first_error(spark):
    invalid_rows = [
        ("", "too_few_fields", None),
        ("x,hi,d,,,,7,,,,,,,", "too_few_fields", None),
        ("1,hi,d,,,,7,,,false,null,0,0,pt", "bad_value", "retweeted_status_id"),
        ("1,hi,d,,,,7,,,yes,null,0,0,pt", "bad_value", "is_quote_status"),
        ("1,hi,d,,,,7,,,false,,2147483648,0,pt", "bad_value", "retweet_count"),
        ("1,hi,d,,,,7\x7f,,,false,,0,0,pt", "bad_value", "user_id"),
        ("9223372036854775808,hi,d,,,,7,,,false,,0,0,pt", "bad_value", "id"),
    ]
    result = delimited.validate(
        lines(spark, *(row[0] for row in invalid_rows)), schemas.TWEETS
    )
    assert_rows(result.rejected, invalid_rows)
    assert result.accepted.isEmpty()


def test_validate_splits_each_line_once(spark):
    accepted = delimited.validate(lines(spark, ""), schemas.USERS).accepted
    assert (
        accepted._jdf.queryExecution()
        .optimizedPlan()
        .toJSON()
        .count("expressions.StringSplit")
        == 1
    )


def test_validate_accepts_exported_nulls_with_null_token(spark):
    exported = delimited.serialize(
        table(spark, schemas.TWEETS, [{"id": 1, "text": "hi"}])
    )
    assert_rows(exported, [("1,hi" + ",null" * 12,)])
    assert delimited.validate(exported, schemas.TWEETS).accepted.isEmpty()
    accepted = delimited.validate(exported, schemas.TWEETS, null_token="null").accepted
    assert_rows(
        accepted.select("id", "text", "retweeted_status_id", "lang"), [(1, "hi", 0, "")]
    )


def test_quoting_error_rejects_only_affected_line(spark):
    invalid = [
        ("a,b,c", "wrong_field_count"),
        *((line, "bad_quoting") for line in ['a,"open', 'a,b"c', '"a"b,c']),
    ]
    long_value = 'x"' * 50_000
    valid = [
        '" a,""b"" ",ã',
        '"",',
        '"""",' + '"' + long_value.replace('"', '""') + '"',
    ]
    result = quoted.validate(
        lines(spark, *dict(invalid), *valid), StructType.fromDDL("a string, b string")
    )
    assert_rows(result.accepted, [(' a,"b" ', "ã"), (None, None), ('"', long_value)])
    assert_rows(result.rejected, invalid)


EDGE_CASE_TEXT = (
    st.none() | st.text(',"\\\r\n\t #\x00\ufeffa😀', max_size=6) | st.text(max_size=6)
)


@given(
    st.lists(
        st.tuples(
            EDGE_CASE_TEXT, st.none() | st.integers(-(2**63), 2**63 - 1), EDGE_CASE_TEXT
        ),
        min_size=40,
    )
)
@example([(None, None, None), ("", None, "null"), ("a\r\nb", 1, "\r")])
@example([('"', 2, '""'), ("\\", 3, '\\"'), (" ", 4, "\n")])
def test_quoted_csv_round_trip_is_lossless(spark, tmp_path, rows):
    original = table(spark, "a string, n bigint, b string", rows)
    output_dir = f"{tempfile.mkdtemp(dir=tmp_path)}/files"
    write_lines(quoted.serialize(original), output_dir)
    assert_rows(quoted.read(spark, output_dir, original.schema), rows)


def test_all_short_special_character_sequences_round_trip(spark, tmp_path):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in itertools.product(',"\\\r\n \x00a', repeat=length)
    ]
    original = table(spark, "a string, b string", zip(texts, texts))
    write_lines(quoted.serialize(original), f"{tmp_path}/files")
    assert_rows(
        quoted.read(spark, f"{tmp_path}/files", original.schema), zip(texts, texts)
    )


def test_fingerprint_ignores_row_order_but_not_null_position(spark):
    def compute_fingerprint(*rows):
        return quoted.fingerprint(table(spark, "a string, b string", rows))

    assert compute_fingerprint(("x", None), ("y", "")) == compute_fingerprint(
        ("y", ""), ("x", None)
    )
    assert compute_fingerprint(("x", None)) != compute_fingerprint((None, "x"))


def test_status_requires_single_complete_json_object_with_integer_id(spark):
    valid = [
        ' {"id":1,"text":"\\u00e3\\n","created_at":"Fri Mar 08 22:04:09 +0000 2024","author":{"id":5},"x":[{}]} ',
        '{"author":"someone","retweet_count":"many","created_at":"yesterday","id":-2}',
    ]
    truncated = ['{"id":3', '{"id":3,"author":{"id":4}']
    with_trailing_data = ['{"id":3} x', '{"id":3}{"id":4}', '{"id":3},"a"]']
    invalid_by_reason = {
        "empty": ["", " "],
        "not_an_object": [
            *truncated,
            *with_trailing_data,
            "{'id':3}",
            '[{"id":3}]',
            "3",
        ],
        "no_id": [
            '{"limit":{"id":3}}',
            '{"id":null}',
            '{"id":"3"}',
            '{"id":3.0}',
            '{"id":9223372036854775808}',
        ],
    }
    rejected = [
        (line, reason)
        for reason, invalid_lines in invalid_by_reason.items()
        for line in invalid_lines
    ]
    raw = lines(spark, *valid, *(line for line, _ in rejected)).withColumn(
        "arrival_ts", F.current_timestamp()
    )
    result = feed.validate_statuses(feed.parse_json_lines(raw))
    assert result.accepted.schema.simpleString() == schemas.STATUSES.simpleString()
    assert_rows(
        result.accepted.select("id", "text", "created_at", "author.id"),
        [(1, "ã\n", datetime(2024, 3, 8, 22, 4, 9), 5), (-2, None, None, None)],
    )
    assert_rows(result.rejected, rejected)


def test_type_mismatch_does_not_affect_other_fields(spark):
    invalid = [
        '"retweet_count":9999999999',
        '"quoted_status_id":""',
        '"place":[{"id":"p"}]',
        '"quoted_status":{"id":[]}',
    ]
    author = (
        '"author":{"verified":"no","followers_count":{},"id":5,"screen_name":"ana"}'
    )
    raw = lines(
        spark, *(f'{{{field},{author},"id":1,"lang":"pt"}}' for field in invalid)
    )
    statuses = feed.validate_statuses(
        feed.parse_json_lines(raw.withColumn("arrival_ts", F.now()))
    ).accepted
    assert_rows(
        statuses.select("id", "lang", "author.id", "author.screen_name"),
        [(1, "pt", 5, "ana")] * len(invalid),
    )


def test_write_table_and_managed_directory_reject_existing_paths(spark, tmp_path):
    write_file(tmp_path / "kept.txt", "precious")
    with pytest.raises(AnalysisException, match="already exists"):
        write_table(spark.range(1), str(tmp_path))
    with pytest.raises(FileExistsError):
        ManagedDirectory(spark, str(tmp_path))
    assert (tmp_path / "kept.txt").exists()


def test_committed_batch_is_kept_and_uncommitted_batch_is_hidden_and_rewritten(
    spark, tmp_path
):
    batch_table = BatchTable(spark, str(tmp_path), "id bigint")
    batch_table.write(spark.range(0, 2), 0)
    batch_table.write(spark.range(2, 4), 1)
    (tmp_path / "batch=1" / "_SUCCESS").unlink()
    assert_rows(batch_table.read(), [(0,), (1,)])

    assert batch_table.write(spark.range(0, 2), 0, rows_seen=F.count("*")) == {
        "rows_seen": 2
    }
    batch_table.write(spark.range(2, 4), 1)
    assert_rows(batch_table.read(), [(0,), (1,), (2,), (3,)])
    assert_rows(batch_table.read_latest(before=1), [(0,), (1,)])
    assert list(tmp_path.glob("_superseded/batch=1-*/*.parquet"))
    assert spark.read.parquet(str(tmp_path), recursiveFileLookup=True).count() == 4


def test_batch_table_deletes_only_batches_written_by_same_instance(spark, tmp_path):
    BatchTable(spark, str(tmp_path), "id bigint").append(spark.range(1))
    reopened_table = BatchTable(spark, str(tmp_path), "id bigint")
    for batch_id in range(3):
        reopened_table.write(spark.range(1), batch_id)
    reopened_table.forget_before(2)
    assert reopened_table.batches() == [0, 2]
