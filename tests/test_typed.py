"""Tests for fingerprinting, unloading and loading typed rows."""

import re
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from snapsift.functions.encoding import decode_fields, encode_row
from snapsift.functions.fingerprints import row_fingerprint
from snapsift.functions.lines import fields
from snapsift.layout import HEADER_FILE
from snapsift.operators.field_types import id_field, text_field
from snapsift.plans.typed_tables import TypedLoad, unload
from snapsift.queries.typed import typed_row_fingerprint
from snapsift.runtime.manifests import create_manifest_df
from snapsift.sources.tables import load_table
from tests.support import (
    to_multiset,
    file_states,
    hashable,
    march,
    read_published_lines,
    settings,
    read_sidecar,
    snap,
)


def test_fingerprints_match_if_and_only_if_rows_match(spark, tables):
    tickets_df = load_table(spark, tables, "ticket_snapshots")
    value_cols = [name for name in tickets_df.columns if name != "snap_date"]
    rows = tickets_df.select(
        "ticket_id", "snap_date", row_fingerprint(value_cols), F.struct(*value_cols)
    ).collect()
    content_counts = Counter(hashable(content) for *_, content in rows)

    assert all(re.fullmatch("[0-9a-f]{64}", fp) for _, _, fp, _ in rows)
    assert (
        len({row[2] for row in rows})
        == len({hashable(row[2:]) for row in rows})
        == len(content_counts)
    )
    assert to_multiset(typed_row_fingerprint(spark, tables)) == to_multiset(
        (*row[:3], content_counts[hashable(row[3])]) for row in rows
    )


def test_fingerprints_and_encoded_lines_are_independent_of_session_time_zone(spark):
    def encode_and_fingerprint(time_zone):
        with settings(spark, {"spark.sql.session.timeZone": time_zone}):
            df = spark.sql(
                "SELECT TIMESTAMP_NTZ'2024-03-10 02:30:00' AS a, timestamp_micros(1500001) AS b"
            )
            return df.select(
                encode_row(df.schema.fields), row_fingerprint(df.columns)
            ).first()[:]

    assert encode_and_fingerprint("UTC") == encode_and_fingerprint(
        "America/Los_Angeles"
    )
    assert (
        encode_and_fingerprint("UTC")[0]
        == "2024-03-10 02:30:00.000000|1970-01-01 00:00:01.500001"
    )


def test_nested_values_are_encoded_unambiguously(spark):
    df = spark.sql(
        "SELECT map('b', 1, 'a,', NULL) AS m, array(array(), array(''), NULL) AS a, X'0A' AS b, true AS t"
    )
    assert (
        df.select(encode_row(df.schema.fields)).first()[0]
        == r"[(a\c,\N),(b,1),]|[[],[,],\N,]|0A|true"
    )


def test_encode_rejects_unsupported_type(spark):
    with pytest.raises(TypeError):
        encode_row(spark.sql("SELECT INTERVAL 1 DAY AS span").schema.fields)


def test_encode_decode_round_trip(spark):
    texts = [None, *("".join(chars) for chars in product("\\bnN,|\n]", repeat=3))]
    source_df = create_manifest_df(
        spark, [(text,) for text in texts], "text string"
    ).selectExpr(
        "text",
        "array(text, '', text) AS list",
        "struct(text, 1.5D AS number) AS pair",
        "cast(text AS binary) AS bytes",
        "timestamp_micros(length(text)) AS moment",
        "text > 'a' AS flag",
    )
    encoded_df = source_df.select(
        fields(encode_row(source_df.schema.fields)).alias("values")
    )
    assert (
        encoded_df.select(
            decode_fields(F.col("values"), source_df.schema.fields)
        ).collect()
        == source_df.collect()
    )


def test_decode_rejects_doubly_nested_values(spark):
    with pytest.raises(TypeError):
        decode_fields(
            F.col("values"), spark.sql("SELECT array(array(1)) AS nested").schema.fields
        )


def test_unload_writes_gzip_backups_with_header(spark, layout):
    rows = [(1, march(1), "two\nlines"), (2, march(2), None)]
    df = create_manifest_df(spark, rows, "id bigint, snap_date date, body string")
    assert unload(df, layout.backups, "s", "t") == [snap(1), snap(2)]
    assert read_published_lines(layout.backups, snap(1)) == [r"1|two\nlines"]
    assert read_sidecar(layout.backups, snap(2), HEADER_FILE) == "id|body\n"


def test_typed_load_is_idempotent(spark, tmp_path):
    loader = TypedLoad(
        spark, str(tmp_path), [id_field("id", required=True), text_field("name")]
    )
    delta_df = create_manifest_df(
        spark, [("1|", 2), ("x|y", 1)], "line string, copies bigint"
    )
    assert loader.load(delta_df, snap(1))
    files_before = file_states(tmp_path)
    assert not loader.load(delta_df, snap(1))
    assert file_states(tmp_path) == files_before
    assert to_multiset(spark.read.parquet(loader.table.folder(snap(1)))) == to_multiset(
        [("1|", 1, None)] * 2
    )
    assert to_multiset(
        spark.read.parquet(loader.quarantine.folder(snap(1)))
    ) == to_multiset([("x|y", "id")])
