"""The ingest job against the plain-Python statement of its rules."""

import json
import os

import pytest

from marquee.plans import ingest_queries as iq
from marquee.plans.sql import reference_sql
from marquee.schemas import RAW_COLUMNS
from tests import reference_ingest as ref
from tests.compare import assert_same_rows, duck_connect, duck_rows, norm, spark_rows
from tests.conftest import data_dir

DATASETS = [d for d in ("sf0.01", "odd") if os.path.isdir(data_dir(d))]


@pytest.fixture(scope="module", params=DATASETS)
def case(request):
    d = data_dir(request.param)
    return d, ref.run(d)


@pytest.mark.parametrize("name", ["fetch_by_id", "fetch_backoff_cost", "fetch_status_summary",
                                  "resume_ingest_after_stop"])
def test_fetch_log_queries_match_reference_sql(spark, case, name):
    d, _ = case
    got = spark_rows(getattr(iq, name)(spark, d))
    assert_same_rows(got, duck_rows(duck_connect(d), reference_sql(name)))


def test_fetch_by_id_matches_python_replay(spark, case):
    d, expected = case
    got = {r["request_id"]: r for r in iq.fetch_by_id(spark, d).collect()}
    assert set(got) == set(expected)
    for rid, e in expected.items():
        g = got[rid]
        assert (g["attempts"], g["http_status"], g["payload"]) == (e["attempts"], e["http_status"], e["payload"]), rid


def test_backfill_credits(spark, case):
    d, expected = case
    got = {r["request_id"]: r for r in iq.backfill_credits(spark, d).collect()}
    want = {rid: e for rid, e in expected.items() if e["final"] is not None}
    assert set(got) == set(want)
    for rid, e in want.items():
        assert got[rid]["backfilled"] == e["backfilled"], rid
        assert json.loads(got[rid]["payload"]) == e["final"], rid


def test_validate_records(spark, case):
    d, expected = case
    got = {r["request_id"]: r for r in iq.validate_records(spark, d).collect()}
    want = {rid: e for rid, e in expected.items() if e["final"] is not None}
    assert set(got) == set(want)
    for rid, e in want.items():
        assert got[rid]["valid"] == e["valid"], (rid, got[rid]["errors"])
        assert (len(got[rid]["errors"]) == 0) == e["valid"]
    assert any(not e["valid"] for e in want.values()), "the test tables hold rejected records"


def test_rejected_records_partition_backfilled_rows(spark, case):
    d, expected = case
    rejected = iq.rejected_records(spark, d).collect()
    want = {rid for rid, e in expected.items() if e["valid"] is False}
    assert {r["request_id"] for r in rejected} == want
    assert all(len(r["errors"]) > 0 for r in rejected)
    runs = {rid: e["run_id"] for rid, e in expected.items()}
    assert all(r["run_id"] == runs[r["request_id"]] for r in rejected)


def _typed_expected(expected):
    rows = []
    for rid, e in expected.items():
        if e["typed"] is not None:
            rows.append([rid] + [norm(e["typed"][c]) for c in RAW_COLUMNS])
    return ["request_id", *RAW_COLUMNS], rows


def test_typed_records(spark, case):
    d, expected = case
    assert_same_rows(spark_rows(iq.typed_records(spark, d)), _typed_expected(expected), rel=1e-6)


def test_ingest_movies_writes_and_reads_back_typed_rows(spark, case):
    d, expected = case
    assert_same_rows(spark_rows(iq.ingest_movies(spark, d)), _typed_expected(expected), rel=1e-6)


def test_ingest_audit(spark, case):
    d, expected = case
    want = {}
    for e in expected.values():
        a = want.setdefault(e["run_id"], {"keys": 0, "ids": set(), "loaded": 0, "rejected": 0, "failed": 0})
        a["keys"] += 1
        a["ids"].add(e["movie_id"])
        if e["valid"] is True:
            a["loaded"] += 1
        elif e["valid"] is False:
            a["rejected"] += 1
        else:
            a["failed"] += 1
    got = iq.ingest_audit(spark, d).collect()
    assert len(got) == len(want)
    for r in got:
        a = want[r["run_id"]]
        assert (r["keys_requested"], r["distinct_keys"], r["records_loaded"], r["records_rejected"],
                r["fetch_failed"]) == (a["keys"], len(a["ids"]), a["loaded"], a["rejected"], a["failed"])
        assert r["keys_requested"] == r["records_loaded"] + r["records_rejected"] + r["fetch_failed"]


def test_refetch_failed_keys(spark, case):
    d, expected = case
    latest = {}
    for rid, e in expected.items():
        k = (e["requested_at"], rid)
        if e["movie_id"] not in latest or k > latest[e["movie_id"]][0]:
            latest[e["movie_id"]] = (k, e)
    want = {(m, e["request_id"], e["run_id"]) for m, (_, e) in latest.items()
            if e["typed"] is None and e["http_status"] != 404}
    got = {(r["movie_id"], r["last_request_id"], r["last_run_id"]) for r in iq.refetch_failed_keys(spark, d).collect()}
    assert got == want


def _latest_typed(expected):
    best = {}
    for rid, e in expected.items():
        t = e["typed"]
        if t is None or t["id"] is None:
            continue
        k = (e["fetched_at"], rid)
        if t["id"] not in best or k > best[t["id"]][0]:
            best[t["id"]] = (k, e)
    return best


def test_latest_snapshot_per_movie(spark, case):
    d, expected = case
    best = _latest_typed(expected)
    rows = [[norm(e["typed"][c]) for c in RAW_COLUMNS] + [norm(e["fetched_at"])] for _, e in best.values()]
    assert_same_rows(spark_rows(iq.latest_snapshot_per_movie(spark, d)), ([*RAW_COLUMNS, "fetched_at"], rows),
                     rel=1e-6)


def test_refresh_catalog_end_to_end(spark, case, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    d, expected = case
    best = _latest_typed(expected)
    recs = [dict(e["typed"], loaded_at=e["fetched_at"]) for _, e in best.values()]
    src = pq.read_table(f"{d}/movie_records.parquet").schema
    pq.write_table(pa.Table.from_pylist(recs, schema=src), tmp_path / "movie_records.parquet")
    con = duck_connect(d)
    con.execute(f"CREATE OR REPLACE VIEW movie_records AS SELECT * FROM read_parquet('{tmp_path}/movie_records.parquet')")
    want = duck_rows(con, reference_sql("clean_catalog"))
    assert_same_rows(spark_rows(iq.refresh_catalog_end_to_end(spark, d)), want, rel=1e-6)


def test_resumed_ingest_equals_one_uninterrupted_ingest(spark, case, tmp_path):
    """Stop after the first runs' responses landed, resume over everything: nothing lost or loaded twice."""
    from pyspark.sql import functions as F

    from marquee.plans import resume
    from marquee.sources.tables import credit_responses, fetch_requests, movie_responses
    d, expected = case
    requests, movie, credit = fetch_requests(spark, d), movie_responses(spark, d), credit_responses(spark, d)
    store = str(tmp_path / "store")
    # The fetcher stopped after the first half of the runs: only their requests have landed.
    first_runs = requests.filter(F.col("run_id") <= F.lit(int(requests.agg(F.max("run_id")).first()[0]) // 2))
    early = first_runs.select("request_id")
    resume.run_session(spark, requests, movie.join(early, "request_id", "left_semi"),
                       credit.join(early, "request_id", "left_semi"), store)
    pending = resume.pending_requests(spark, requests, store)
    assert pending.join(early, "request_id", "left_semi").join(movie, "request_id", "left_semi").count() == 0
    resume.run_session(spark, requests, movie, credit, store)
    resume.run_session(spark, requests, movie, credit, store)
    loaded = resume.loaded_records(spark, store)
    assert loaded.count() == loaded.select("request_id").distinct().count()
    assert_same_rows(spark_rows(loaded), _typed_expected(expected), rel=1e-6)
    still = resume.pending_requests(spark, requests, store)
    assert_same_rows(spark_rows(still.select("request_id")),
                     spark_rows(requests.join(movie, "request_id", "left_anti").select("request_id")))


def test_resume_after_a_stop_within_requests(spark, case, tmp_path):
    """Stop before any credits and any retry landed; the next session completes the failed requests."""
    from pyspark.sql import functions as F

    from marquee.plans import resume
    from marquee.sources.tables import credit_responses, fetch_requests, movie_responses
    d, expected = case
    requests, movie, credit = fetch_requests(spark, d), movie_responses(spark, d), credit_responses(spark, d)
    store = str(tmp_path / "store")
    resume.run_session(spark, requests, movie.filter("attempt = 1"), credit.filter(F.lit(False)), store)
    resume.run_session(spark, requests, movie, credit, store)
    assert_same_rows(spark_rows(resume.loaded_records(spark, store)), _typed_expected(expected), rel=1e-6)


def test_only_a_whole_json_value_counts_as_a_body(spark):
    from pyspark.sql import functions as F

    from marquee.operators.fetch_replay import parse_body
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Bodies made up for the test, some cut off or run together.
    bodies = {'{"a":1}': '{"a":1}', '{"a":1} xyz': None, '{"a":1,"a":2}': '{"a":2}', '{"a":1},{"b":2}': None, "[1],[2": None, "": None, "null": "null"}
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select("body", F.to_json(parse_body(F.col("body"))))
    assert {r[0]: r[1] for r in rows.collect()} == bodies
