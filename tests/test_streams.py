"""Streaming status counts and claim intake against brute-force answers."""

import os
import uuid

from pyspark.sql import functions as F

from larder.plans import reports
from larder.schema import SPECS, TABLE_ORDER, Tables
from larder.session import scratch_path
from larder.sources import store
from larder.streaming import claims_intake, status_counts
from tests.conftest import GOLDEN, make_table, make_tables, rows, same


def write_files(spark, df, folder, key):
    names = [r[0] for r in df.select(key).distinct().orderBy(key).collect()]
    for i, name in enumerate(names):
        df.where(F.col(key) == name).coalesce(1).write.parquet(f"{folder}/part_{i:04d}")


def test_status_counts_survive_restart(spark):
    claims = make_tables(spark).claims.withColumn("batch", F.col("claim_id") % 3)
    source = scratch_path(spark, "claims-src")
    write_files(spark, claims, source, "batch")
    work = scratch_path(spark, "claims-work")
    first = status_counts.start_status_counts(spark, f"{source}/part_0000", work)
    first.awaitTermination()
    status_counts.start_status_counts(spark, f"{source}/part_000*", work).awaitTermination()
    got = rows(spark.read.parquet(f"{work}/counts"))
    assert same(got, rows(reports.claims_by_status(make_tables(spark))))


def raw(spark, data):
    return spark.createDataFrame(data, SPECS["claims"].raw_struct.add("note", "string"))


def test_intake_matches_row_by_row_rules(spark):
    name = f"intake_{uuid.uuid4().hex[:8]}"
    store.ensure_database(spark, name, scratch_path(spark, name))
    store.ensure_tables(spark, name)
    for table in TABLE_ORDER:
        store.append_rows(make_table(spark, table, GOLDEN[table]), name, table)
    # Made-up sheet rows: repeats across files, a late row, bad cells and an orphan.
    sheet = raw(
        spark,
        [
            ("d1.xlsx", 2, "10", "1", "1", "Completed", "2025-12-01 10:00", "2", None),
            ("d1.xlsx", 3, "10", "2", "2", "Pending", "2025-12-01 11:00", "3", None),
            ("d1.xlsx", 4, "1", "1", "1", "Completed", "2025-12-01 12:00", "1", None),
            ("d1.xlsx", 5, "11", "1", "1", "A very long status text here", "2025-12-01", "1", None),
            ("d2.xlsx", 2, "12", "99", "1", "Completed", "2025-12-02", "1", "late"),
            ("d2.xlsx", 3, "11", "2", "3", "Completed", "2025-10-02", "1", None),
            ("d2.xlsx", 4, "13", "2", "3", "Completed", "yesterday", "1", None),
            ("d2.xlsx", 5, "14", "2", "3", "NA", "2025-12-02", "1", None),
            ("d3.xlsx", 2, "10", "2", "3", "Completed", "2025-12-03", "5", None),
            ("d3.xlsx", 3, "15", "2", "3", "Completed", "2025-12-03", "0", None),
        ],
    )
    source = scratch_path(spark, "intake-src")
    write_files(spark, sheet, source, "_file")
    work = scratch_path(spark, "intake-work")
    got = dict(((r[0], r[1]), r[2]) for r in rows(claims_intake.run_intake(spark, name, f"{source}/*", work, 1)))
    assert got == {
        ("d1.xlsx", 2): "inserted",
        ("d1.xlsx", 3): "skipped",
        ("d1.xlsx", 4): "skipped",
        ("d1.xlsx", 5): "quarantined",
        ("d2.xlsx", 2): "quarantined",
        ("d2.xlsx", 3): "inserted",
        ("d2.xlsx", 4): "quarantined",
        ("d2.xlsx", 5): "quarantined",
        ("d3.xlsx", 2): "skipped",
        ("d3.xlsx", 3): "quarantined",
    }
    claims = Tables.from_catalog(spark, name).claims
    assert sorted(r[0] for r in claims.select("claim_id").collect()) == [1, 2, 3, 4, 5, 10, 11]
    quarantined = spark.read.parquet(f"{work}/quarantine")
    assert quarantined.count() == 5
    # Restarting over the same files neither repeats nor loses rows.
    again = dict(((r[0], r[1]), r[2]) for r in rows(claims_intake.run_intake(spark, name, f"{source}/*", work, 2)))
    assert again == got
    assert Tables.from_catalog(spark, name).claims.count() == 7


def brute_force_outcomes(path):
    """Row-by-row statement of the intake rules, with cells converted by DuckDB."""
    from larder.functions import cells_sql as q
    from larder.operators.clean import COERCE_TYPES_SQL
    from tests.conftest import duck

    con = duck(path)
    missing = " OR ".join(q.missing(c) for c in SPECS["claims"].names)
    raw = {
        (r[0], r[1]): r[2:]
        for r in con.execute(
            f"SELECT _file, _row, ({missing}) AS any_missing, {q.too_long('status', 20)} AS long_status FROM raw_claims"
        ).fetchall()
    }
    typed = con.execute(f"SELECT * FROM ({COERCE_TYPES_SQL}) ORDER BY _file, _row").fetchall()
    listings = {r[0] for r in con.execute("SELECT listing_id FROM food_listings").fetchall()}
    receivers = {r[0] for r in con.execute("SELECT receiver_id FROM receivers").fetchall()}
    known = {r[0] for r in con.execute("SELECT claim_id FROM claims").fetchall()}
    out = {}
    for f, r, claim_id, listing_id, receiver_id, status, ts, quantity, failed in typed:
        any_missing, long_status = raw[(f, r)]
        bad = any_missing or failed or long_status or quantity < 1
        bad = bad or listing_id not in listings or receiver_id not in receivers
        if bad:
            out[(f, r)] = "quarantined"
        elif claim_id in known:
            out[(f, r)] = "skipped"
        else:
            known.add(claim_id)
            out[(f, r)] = "inserted"
    return out


def test_intake_matches_brute_force(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    name = f"intake_{uuid.uuid4().hex[:8]}"
    store.ensure_database(spark, name, scratch_path(spark, name))
    store.ensure_tables(spark, name)
    t = Tables.read(spark, path)
    for table in TABLE_ORDER:
        store.append_rows(t[table], name, table)
    sheet = spark.read.parquet(os.path.join(path, "raw_claims.parquet"))
    source = scratch_path(spark, "intake-src")
    write_files(spark, sheet, source, "_file")
    got = {(r[0], r[1]): r[2] for r in claims_intake.run_intake(spark, name, f"{source}/*", scratch_path(spark, "intake-a")).collect()}
    expected = brute_force_outcomes(path)
    assert got == expected
    added = Tables.from_catalog(spark, name).claims.count() - t.claims.count()
    assert added == sum(v == "inserted" for v in expected.values())


def test_replayed_batch_decides_the_same(spark):
    """A batch run twice (as after a crash before its commit) neither repeats nor changes rows."""
    name = f"intake_{uuid.uuid4().hex[:8]}"
    store.ensure_database(spark, name, scratch_path(spark, name))
    store.ensure_tables(spark, name)
    for table in TABLE_ORDER:
        store.append_rows(make_table(spark, table, GOLDEN[table]), name, table)
    batch = raw(
        spark,
        [
            ("d1.xlsx", 2, "10", "1", "1", "Completed", "2025-12-01 10:00", "2", None),
            ("d1.xlsx", 3, "10", "2", "2", "Pending", "2025-12-01 11:00", "3", None),
            ("d1.xlsx", 4, "11", "2", "2", "Pending", "2025-12-01 11:00", "0", None),
        ],
    )
    work = scratch_path(spark, "intake-work")
    process = claims_intake._process(name, work)
    process(batch, 0)
    first = sorted(rows(claims_intake.intake_outcomes(spark, work)))
    process(batch, 0)
    second = sorted(rows(claims_intake.intake_outcomes(spark, work)))
    assert first == second == [("d1.xlsx", 2, "inserted"), ("d1.xlsx", 3, "skipped"), ("d1.xlsx", 4, "quarantined")]
    spark.catalog.refreshTable(f"{name}.claims")
    assert Tables.from_catalog(spark, name).claims.count() == 6
