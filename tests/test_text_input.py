"""Test reading and parsing text logs. The malformed lines are synthetic test data."""

import gzip
import os

import pytest
from pyspark.errors import StreamingQueryException

from shoppulse.jobs import forecast, from_text, ingest, logins, payments
from shoppulse.sources.logs import (
    ACCESS,
    BEHAVIOR,
    LINES,
    LOGINS,
    POINTS,
    define_access_log,
)
from shoppulse.sources.text import (
    MalformedLineError,
    number_lines,
    parse_lines,
    read_text,
)
from shoppulse.streaming.options import StreamOptions
from tests.support import append_log_file, make_log_df, to_sorted_rows

TEXT_OPTIONS = StreamOptions(input_format="text")
QUARANTINE_TEXT_OPTIONS = StreamOptions(input_format="text", bad_lines="quarantine")


def add_text_file(input_dir, *lines):
    """Write a text file with the latest modification time in `input_dir` and return the directory."""
    input_dir.mkdir(exist_ok=True)
    file_number = len(list(input_dir.iterdir())) + 1
    (input_dir / f"{file_number}.log").write_text(
        "".join(f"{line}\n" for line in lines)
    )
    os.utime(input_dir / f"{file_number}.log", (file_number, file_number))
    return str(input_dir)


def parse_log_lines(spark, log, *lines):
    result = parse_lines(
        make_log_df(spark, LINES, [(log.name, "a.log", line) for line in lines]), log
    )
    return to_sorted_rows(result.accepted), to_sorted_rows(
        result.rejected, "seq", "reason"
    )


def test_parses_integers_strictly_and_preserves_strings(spark):
    accepted, rejected = parse_log_lines(
        spark,
        BEHAVIOR,
        '+1,-9223372036854775808,007," pv",253402300799,extra',
        "1,2,3,,0",
        None,
        "1,2,3,pv",
        " 1,2,3,pv,4",
        "1,9223372036854775808,3,pv,4",
        "1,2,2147483648,pv,4",
        "1,2,3,pv,253402300800",
        "1,2,3,pv,-1",
        "1,2,3,pv,4\n",
    )
    assert accepted == [(1, 1, -(2**63), 7, '" pv"', 253402300799), (2, 1, 2, 3, "", 0)]
    reasons = [
        "null line",
        "too few fields",
        "bad user_id",
        "bad item_id",
        "bad category_id",
    ]
    assert rejected == list(enumerate(reasons + ["bad ts"] * 3, start=3))


def test_timestamps_must_be_valid_and_match_format(spark):
    timestamps = [
        "29/02/2024:23:59:59",
        "01/01/0001:00:00:00",
        "29/02/2023:00:00:00",
        "1/03/2024:00:00:00",
        "01/03/2024:24:00:00",
        "01/03/2024:23:59:60",
    ]
    lines = [f"192.0.2.1 - - {timestamp} +0500 GET /" for timestamp in timestamps]
    accepted, rejected = parse_log_lines(spark, ACCESS, *lines)
    assert [row[3] for row in accepted] == [1709251199, -62135596800] and len(
        rejected
    ) == 4
    assert (
        parse_log_lines(spark, define_access_log("+08:00"), lines[0])[0][0][3]
        == 1709251199 - 8 * 3600
    )


def test_decimals_must_be_finite(spark):
    invalid_lines = [
        "NaN,1",
        "1,Infinity",
        "1e999,1",
        ".,1",
        "1d,1",
        "0x10,1",
        "\t1,1",
        "1",
    ]
    accepted, rejected = parse_log_lines(
        spark, POINTS, " .5 ,-7.", "4.25e1,+1E-2,x", *invalid_lines
    )
    assert accepted == [(1, 0.5, -7.0), (2, 42.5, 0.01)] and len(rejected) == len(
        invalid_lines
    )


def test_lines_are_numbered_in_order_across_splits_and_compressed_files(
    spark, tmp_path
):
    source = add_text_file(tmp_path / "in", *range(1, 501))
    with gzip.open(tmp_path / "in" / "0.log.gz", "wt") as newer_file:
        newer_file.writelines(f"{number}\n" for number in range(501, 1001))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "200")
    lines_df = number_lines(read_text(session, source), "any", after=10)
    assert to_sorted_rows(lines_df, "seq", "line") == [
        (10 + n, str(n)) for n in range(1, 1001)
    ]


def test_line_numbers_are_stable_when_split_boundaries_change(spark, tmp_path):
    source = add_text_file(tmp_path / "in", *range(1, 501))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    lines_df = number_lines(read_text(session, source), "any")
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    assert to_sorted_rows(lines_df, "seq", "line") == [
        (n, str(n)) for n in range(1, 501)
    ]


def test_malformed_line_fails_job_until_quarantine_is_enabled(spark, tmp_path):
    lines = ("7,192.0.2.1,fail,100", "7,oops", "7,192.0.2.1,fail,101")
    source = add_text_file(tmp_path / "in", *lines)
    output = str(tmp_path / "out")
    with pytest.raises(StreamingQueryException, match="too few fields at seq 2"):
        logins.login_fail_pairs(spark, source, output, options=TEXT_OPTIONS)
    warnings_df = logins.login_fail_pairs(
        spark, source, output, options=QUARANTINE_TEXT_OPTIONS
    )
    assert to_sorted_rows(warnings_df, "user_id", "last_seq") == [(7, 3)]
    quarantine_df = spark.read.parquet(f"{output}/quarantine")
    assert to_sorted_rows(quarantine_df, "log_name", "seq", "line") == [
        ("login", 2, "7,oops")
    ]


def test_text_stream_join_matches_rows_across_restart(spark, tmp_path):
    def run_job(order_line, receipt_line):
        sources = add_text_file(tmp_path / "orders", order_line), add_text_file(
            tmp_path / "receipts", receipt_line
        )
        options = StreamOptions(mode="catch-up", input_format="text")
        pairs_df = payments.pay_receipt_join(
            spark, *sources, str(tmp_path / "out"), options=options
        )
        return to_sorted_rows(pairs_df, "tx_id", "pay_seq", "receipt_seq")

    assert run_job("1,pay,a,100", "b,card,101") == []
    assert run_job("2,pay,b,102", "a,card,103") == [("a", 1, 2), ("b", 2, 1)]


def test_ingest_loads_only_new_files_and_partitions_by_date(spark, tmp_path):
    source = add_text_file(tmp_path / "in", "7,,fail,86399", "header,ip,state,seconds")

    def run_ingest():
        typed_df = ingest.ingest_log(
            spark, LOGINS, source, str(tmp_path), options=QUARANTINE_TEXT_OPTIONS
        )
        return to_sorted_rows(typed_df)

    assert run_ingest() == run_ingest() == [(1, 7, "", "fail", 86399)]
    add_text_file(tmp_path / "in", "8,,fail,86400")
    assert run_ingest() == [(1, 7, "", "fail", 86399), (3, 8, "", "fail", 86400)]
    partitions = sorted(path.name for path in tmp_path.glob("accepted/day=*"))
    assert partitions == ["day=1970-01-01", "day=1970-01-02"]
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    ((file_name, seq, reason),) = to_sorted_rows(
        quarantine_df, "file_name", "seq", "reason"
    )
    assert file_name.endswith("/1.log") and (seq, reason) == (2, "bad user_id")


def test_ingest_deduplicates_table_lines_redelivered_in_another_file(spark, tmp_path):
    def run_ingest(dir_name, *lines):
        source = append_log_file(
            tmp_path / dir_name, LINES, [("login", "a.log", line) for line in lines]
        )
        return to_sorted_rows(
            ingest.ingest_log(spark, LOGINS, source, str(tmp_path)), "seq"
        )

    assert run_ingest("first", "7,,fail,5", "oops") == [(1,)]
    assert run_ingest("compacted", "7,,fail,5", "oops", "7,,fail,5") == [(1,), (3,)]
    assert to_sorted_rows(spark.read.parquet(f"{tmp_path}/quarantine"), "seq") == [(2,)]


def test_strict_ingest_writes_nothing_when_batch_has_malformed_line(spark, tmp_path):
    lines = [("login", "a.log", "7,,fail,5"), ("login", "a.log", None)]
    source = append_log_file(tmp_path / "in", LINES, lines)
    with pytest.raises(StreamingQueryException, match="null line at seq 2 in a.log"):
        ingest.ingest_log(spark, LOGINS, source, str(tmp_path), options=StreamOptions())
    assert not (tmp_path / "accepted").exists()


def test_ingest_reads_landed_raw_lines(spark, tmp_path):
    source = add_text_file(tmp_path / "in", "7,é,fail,5", "")
    raw_path = f"{tmp_path}/raw"
    manifest_df = ingest.land_log_lines(
        spark, source, raw_path, log_name="login", options=TEXT_OPTIONS
    )
    assert to_sorted_rows(manifest_df.drop("file_name")) == [("login", 2, 1, 2, 11)]
    typed_df = ingest.ingest_log(
        spark, LOGINS, f"{raw_path}/lines", f"{tmp_path}/typed"
    )
    assert to_sorted_rows(typed_df) == [(1, 7, "é", "fail", 5)]


def test_batch_job_reads_text_directory(spark, tmp_path):
    source = add_text_file(tmp_path / "in", "1,42,3,pv,0", "1,x,3,pv,0")
    ranked_df = from_text.hot_items_from_text(
        spark, source, f"{tmp_path}/out", input_format="text"
    )
    assert to_sorted_rows(ranked_df, "item_id", "cnt") == [(42, 1)] * 12
    assert to_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/quarantine"), "reason"
    ) == [("bad item_id",)]


def test_saved_model_scores_new_points_without_refitting(spark, tmp_path):
    def run_forecast(dir_name, *lines, fit=True):
        source = add_text_file(tmp_path / dir_name, *lines)
        output = f"{tmp_path}/{dir_name}-out"
        model_path = f"{tmp_path}/model"
        predictions_df = forecast.linear_forecast(
            spark, source, output, model=model_path, fit=fit, input_format="text"
        )
        return [
            prediction for (prediction,) in to_sorted_rows(predictions_df, "prediction")
        ]

    assert run_forecast("train", "1,3", "2,5", "4,9") == pytest.approx([3, 5, 9])
    assert run_forecast("score", "10,0", fit=False) == pytest.approx([21])
    with pytest.raises(MalformedLineError, match="bad label"):
        run_forecast("broken", "1,NaN")
