"""Approximate quartiles stay within their stated rank error; exact parts are exact."""

from __future__ import annotations

import os
import tempfile

import pytest

from oracle import connect
from tessera.plans import prices, traffic, traffic_sql

ERROR = 0.01


def _check(spark, base, result, values_sql, key):
    path = os.path.join(tempfile.mkdtemp(prefix="run-approx-"), "r")
    result.write.parquet(path)
    con = connect(base)
    con.execute(f"CREATE VIEW vals AS {values_sql}")
    con.execute(f"CREATE VIEW got AS SELECT * FROM read_parquet('{path}/*.parquet')")
    bad_exact = con.execute(f"""
        SELECT count(*) FROM got g JOIN (SELECT {key}, count(*) n, min(v) mn, max(v) mx FROM vals GROUP BY {key}) e
        USING ({key}) WHERE g.n <> e.n OR g.min <> e.mn OR g.max <> e.mx""").fetchone()[0]
    assert bad_exact == 0
    keys = con.execute("SELECT count(*) FROM got").fetchone()[0]
    assert keys == con.execute(f"SELECT count(DISTINCT {key}) FROM vals").fetchone()[0]
    for col, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
        bad = con.execute(f"""
            SELECT count(*) FROM got g WHERE NOT (
              EXISTS (SELECT 1 FROM vals v WHERE v.{key} = g.{key} AND v.v = g.{col})
              AND (SELECT count(*) FROM vals v WHERE v.{key} = g.{key} AND v.v < g.{col}) <= {q} * g.n + {ERROR} * g.n
              AND (SELECT count(*) FROM vals v WHERE v.{key} = g.{key} AND v.v <= g.{col}) >= {q} * g.n - {ERROR} * g.n)
        """).fetchone()[0]
        assert bad == 0, col


def test_ticker_close_quartiles_within_error(spark, sf001):
    _check(spark, sf001, prices.ticker_profile_approx(spark, sf001),
           "SELECT ticker, close AS v FROM price_history WHERE close IS NOT NULL", "ticker")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sensor_speed_quartiles_within_error(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    values = traffic_sql.TRAFFIC_DEDUP.replace("SELECT * FROM clean",
                                               "SELECT sensor_id, CAST(average_speed AS DOUBLE) AS v FROM clean")
    _check(spark, base, traffic.sensor_speed_profile_approx(spark, base), values, "sensor_id")
