"""Operator edge cases on small hand-built rows, and brute-force checks of the split plans."""

import json
import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from gearwatch.operators import ewma as ewma_ops
from gearwatch.operators import ingest, points, registry, rules, scoring, windows
from gearwatch.schemas import ASSETS, ASSET_CHANGES, DEVICE_MESSAGES, SITES
from gearwatch.sources import tables

READING_DDL = ("seq bigint, event_id string, asset_id string, device_class string, metric_name string, "
               "value double, event_ts bigint, quality_flag int, ingest_ts bigint")


def payload(**fields):
    return json.dumps(fields)


def test_filter_topic_levels(spark):
    rows = [(1, "site/1/asset/a/rpm", "{}", 0), (2, "site/1/asset/a", "{}", 0), (3, "site/1/asset/a/rpm/x", "{}", 0),
            (4, "Site/1/Asset/a/rpm", "{}", 0), (5, "site//asset//", "{}", 0), (6, "site/x7/asset/a/b", "{}", 0)]
    out = ingest.filter_topic(spark.createDataFrame(rows, DEVICE_MESSAGES)).collect()
    assert {(r.seq, r.site_id) for r in out} == {(1, 1), (5, None), (6, None)}


def test_parse_reasons(spark):
    good = payload(event_id="e", asset_id="a", metric_name="rpm", value=1.5, event_ts=10, quality_flag=1)
    rows = [
        (1, "t", "{bad", 0), (2, "t", "{}", 0), (3, "t", payload(event_id="e", asset_id="a", metric_name="m",
                                                                  value="61.20", event_ts=1), 0),
        (4, "t", payload(value=1.0, event_ts=5), 0),
        (5, "t", '{"event_id": "e", "asset_id": "a", "metric_name": "m", "value": NaN, "event_ts": 1}', 0),
        (6, "t", payload(event_id="e", asset_id="a", metric_name="m", value=1.0, event_ts="2026-10-27T10:21:42Z"), 0),
        (7, "t", payload(event_id="e", asset_id=None, metric_name="m", value=1.0, event_ts=1), 0),
        (8, "t", payload(event_id="e", asset_id="a", metric_name="m", value=1.0, event_ts=1.5), 0),
        (9, "t", good, 0), (9, "t", good, 0), (10, "t", "[1, 2]", 0),
        (11, "t", payload(event_id=7, asset_id="a", metric_name="m", value=1.0, event_ts=1), 0),
    ]
    df = spark.createDataFrame(rows, DEVICE_MESSAGES)
    reasons = {r.seq: r.reason for r in ingest.parse_rejects(df).collect()}
    assert reasons == {1: "malformed_json", 2: "missing_field", 3: "bad_value", 4: "missing_field", 5: "bad_value",
                       6: "bad_time", 7: "missing_field", 8: "bad_time", 10: "malformed_json", 11: "missing_field"}
    parsed = ingest.parse_telemetry(df).collect()
    assert [(r.seq, r.value, r.event_ts, r.quality_flag) for r in parsed] == [(9, 1.5, 10, 1)]


def test_clamp_bounds(spark):
    rows = [(i, f"e{i}", "a", None, "rpm", 1.0, ts, 1, 1000) for i, ts in enumerate([100, 700, 1000, 1300, 2000])]
    out = ingest.clamp_event_time(spark.createDataFrame(rows, READING_DDL), max_skew_ms=300).orderBy("seq").collect()
    assert [r.event_ts for r in out] == [700, 700, 1000, 1300, 1300]
    assert [r.event_ts_raw for r in out] == [100, 700, 1000, 1300, 2000]


def test_drop_redeliveries_keeps_lowest_seq(spark):
    rows = [(5, "e", "a", None, "rpm", 2.0, 1, 1, 0), (3, "e", "a", None, "rpm", 1.0, 1, 1, 0),
            (4, "f", "a", None, "rpm", 1.0, 1, 1, 0)]
    out = {r.event_id: (r.seq, r.value) for r in ingest.drop_redeliveries(spark.createDataFrame(rows, READING_DDL)).collect()}
    assert out == {"e": (3, 1.0), "f": (4, 1.0)}


def _late(spark, rows, chunks=512):
    df = spark.createDataFrame(rows, "event_id string, asset_id string, seq bigint, event_ts bigint")
    return {r.event_id: r.late for r in ingest.route_late_events(df, chunks=chunks).collect()}


def test_route_late_example(spark):
    rows = [("x1", "a", 1, 100_000), ("x2", "a", 2, 95_000), ("x3", "a", 3, 94_999), ("y1", "b", 4, 10_000)]
    assert _late(spark, rows) == {"x1": False, "x2": False, "x3": True, "y1": False}


def test_route_late_chunks_match_brute_force(spark):
    rnd = random.Random(3)
    rows, best = [], {}
    expected = {}
    for seq in range(2000):
        asset = "hot" if rnd.random() < 0.5 else f"d{rnd.randrange(5)}"
        ts = 1_000_000 + seq * 100 + rnd.randrange(-20_000, 2_000)
        prev = best.get(asset)
        expected[f"r{seq}"] = prev is not None and ts < prev - 5000
        best[asset] = ts if prev is None else max(prev, ts)
        rows.append((f"r{seq}", asset, seq * 7, ts))
    assert _late(spark, rows, chunks=37) == expected


def _registry(spark):
    assets = spark.createDataFrame([("pump", 1, "P", "PUMP", 80.0, 3.8, 1.02, None, None),
                                    ("fan", None, "F", "FAN", None, None, None, None, None)], ASSETS)
    sites = spark.createDataFrame([(1, 7, "Austin", "Austin, TX", None, None)], SITES)
    return assets, sites


def test_enrich_known_and_unknown(spark):
    assets, sites = _registry(spark)
    readings = spark.createDataFrame(
        [("e1", 1, "pump", None, "temperature", 50.0, 1, 1, 1, 1), ("e2", 2, "nobody", None, "temperature", 50.0, 1, 1, 1, 1),
         ("e3", 3, "fan", None, "temperature", 50.0, 1, 1, 1, 1)],
        "event_id string, seq bigint, asset_id string, device_class string, metric_name string, value double, "
        "event_ts bigint, event_ts_raw bigint, quality_flag int, ingest_ts bigint")
    out = {r.event_id: r for r in registry.enrich(readings, registry.flatten_registry(assets, sites)).collect()}
    assert math.isclose(out["e1"].value, 51.0) and out["e1"].temp_threshold == 80.0 and out["e1"].site_name == "Austin"
    assert out["e2"].value == 50.0 and (out["e2"].temp_threshold, out["e2"].vibration_threshold) == (85.0, 4.5)
    assert out["e2"].registered is False and out["e3"].registered is True and out["e3"].calibration_constant == 1.0
    flat = {r.asset_id: r for r in registry.flatten_registry(assets, sites).collect()}
    assert flat["pump"].site_timezone == "UTC" and flat["fan"].site_timezone is None


def test_enrich_as_of_versions(spark):
    assets, sites = _registry(spark)
    def img(cal):
        return ("pump", 1, "P", "PUMP", 80.0, 3.8, cal, None, None)

    changes = spark.createDataFrame([
        (1, "pump", "u", img(1.02), img(2.0), 10, 100), (2, "pump", "u", img(2.0), img(3.0), 20, 200),
        (3, "pump", "u", img(2.0), img(3.0), 20, 200), (4, "pump", "d", img(3.0), None, 30, 300),
        (5, "pump", None, None, None, None, None)], ASSET_CHANGES)
    versions = registry.registry_versions(assets.where(F.col("id") == "nobody"), changes)
    readings = spark.createDataFrame(
        [(f"e{t}", t, "pump", None, "rpm", 1.0, t, t, 1, t) for t in (5, 10, 20, 30)],
        "event_id string, seq bigint, asset_id string, device_class string, metric_name string, value double, "
        "event_ts bigint, event_ts_raw bigint, quality_flag int, ingest_ts bigint")
    out = {r.event_ts: r.value for r in registry.enrich_as_of(readings, versions, sites).collect()}
    assert out == {5: 1.0, 10: 2.0, 20: 3.0, 30: 1.0}
    final = registry.apply_registry_changes(assets, changes).collect()
    assert [r.id for r in final] == ["fan"]


def test_window_stats_true_max_and_keys(spark):
    rows = [("a", "t", -3.0, 0), ("a", "t", -1.0, 59_999), ("a", "t", 7.0, 60_000), ("a", "rpm", 2000.0, 10),
            ("a", "t", 50.0, 20)]
    df = spark.createDataFrame(rows, "asset_id string, metric_name string, value double, event_ts bigint")
    out = {(r.metric_name, r.window_end): r for r in windows.window_stats(df.where(F.col("value") < 10)).collect()}
    first = out[("t", 60_000)]
    assert (first.mean, first.min, first.max, first["count"]) == (-2.0, -3.0, -1.0, 2)
    assert out[("t", 120_000)]["count"] == 1
    by_asset = windows.window_stats(df.where(F.col("metric_name") != "z").where(F.col("event_ts") >= 10)
                                    .where(F.col("event_ts") <= 20), keys=("asset_id",)).collect()
    assert [r.mean for r in by_asset] == [1025.0]


def test_merge_window_stats_weights_by_count(spark):
    rows = [("a", "t", v, i * 1000) for i, v in enumerate([1.0, 2.0, 3.0])] + [("a", "t", 10.0, 60_000)]
    df = spark.createDataFrame(rows, "asset_id string, metric_name string, value double, event_ts bigint")
    merged = windows.merge_window_stats(windows.window_stats(df)).collect()
    assert merged[0].mean == 4.0 and merged[0].minutes == 2 and merged[0]["count"] == 4


def _ewma_rows(spark, series):
    rows = []
    for key, values in series.items():
        for i, v in enumerate(values):
            rows.append((f"{key}-{i}", key, "m", i * 1000, i, float(v)))
    return spark.createDataFrame(rows, "event_id string, asset_id string, metric_name string, event_ts bigint, "
                                       "seq bigint, value double")


def test_ewma_worked_example(spark):
    scored = {r.n: r for r in ewma_ops.ewma(_ewma_rows(spark, {"a": [50, 50, 60, 50]})).collect()}
    assert [round(scored[n].ewma_mean, 6) for n in (1, 2, 3, 4)] == [50.0, 50.0, 50.5, 50.475]
    assert [round(scored[n].ewma_var, 6) for n in (1, 2, 3, 4)] == [0.0, 0.0, 10.0, 9.025]
    assert scored[1].prior_mean is None
    alerts = ewma_ops.ewma_alerts(ewma_ops.ewma(_ewma_rows(spark, {"a": [50, 50, 60, 50]}))).collect()
    assert [(a.triggered_value, round(a.threshold_value, 6)) for a in alerts] == [(60.0, 59.986833)]


@pytest.mark.parametrize("values,updated,prior", [
    ([50, 50.03], [], []),
    ([50, 49], [49.0], []),
    ([55, 57, 53, 56, 54, 100], [57.0], [53.0, 100.0]),
])
def test_ewma_baselines(spark, values, updated, prior):
    scored = ewma_ops.ewma(_ewma_rows(spark, {"a": values}))
    assert sorted(r.triggered_value for r in ewma_ops.ewma_alerts(scored).collect()) == updated
    assert sorted(r.triggered_value for r in ewma_ops.ewma_alerts(scored, baseline="prior").collect()) == prior


def _ewma_brute(values, alpha=0.05, beta=0.10):
    out, m, v = [], None, None
    for x in values:
        if m is None:
            m, v = x, 0.0
        else:
            d = x - m
            m = alpha * x + (1 - alpha) * m
            v = (1 - beta) * v + beta * d * d
        out.append((m, v))
    return out


def test_ewma_series_split_over_many_partitions(spark):
    rnd = random.Random(11)
    series = {"hot": [rnd.gauss(50, 3) for _ in range(6000)], "short": [1, 5, 2],
              **{f"s{i}": [rnd.gauss(10, 1) for _ in range(rnd.randrange(1, 60))] for i in range(20)}}
    scored = ewma_ops.ewma(_ewma_rows(spark, series), partitions=23).collect()
    got = {r.event_id: (r.n, r.ewma_mean, r.ewma_var) for r in scored}
    assert len(got) == sum(len(v) for v in series.values())
    for key, values in series.items():
        for i, (m, v) in enumerate(_ewma_brute([float(x) for x in values])):
            n, gm, gv = got[f"{key}-{i}"]
            assert n == i + 1
            assert math.isclose(gm, m, rel_tol=1e-12, abs_tol=1e-12) and math.isclose(gv, v, rel_tol=1e-9, abs_tol=1e-9)


def test_ewma_resumes_from_saved_state(spark):
    values = [50, 51, 49, 60, 52, 48, 47, 55]
    whole = {r.seq: r.ewma_mean for r in ewma_ops.ewma(_ewma_rows(spark, {"a": values})).collect()}
    first = _ewma_rows(spark, {"a": values}).where(F.col("seq") < 4)
    rest = _ewma_rows(spark, {"a": values}).where(F.col("seq") >= 4)
    state = ewma_ops.ewma_final_state(ewma_ops.ewma(first))
    resumed = {r.seq: (r.n, r.ewma_mean) for r in ewma_ops.ewma(rest, initial=state).collect()}
    assert all(resumed[s][1] == whole[s] and resumed[s][0] == s + 1 for s in resumed)


def _breach(spark, rows, by_seq=False):
    return spark.createDataFrame(
        [(f"{rule[0]}{seq if by_seq else ts}", "a", rule, "x", 1.0, 0.5, "WARNING", ts, seq)
         for seq, (rule, ts) in enumerate(rows)],
        "event_id string, asset_id string, rule_id string, metric_name string, triggered_value double, "
        "threshold_value double, severity string, timestamp bigint, seq bigint")


def test_detect_sequence_examples(spark):
    v, t = rules.VIBRATION_RULE, rules.TEMPERATURE_RULE
    rows = [(v, 0), (v, 5_000), (t, 10_000), (t, 20_000)]
    out = sorted(r.event_id for r in rules.detect_sequence(_breach(spark, rows)).collect())
    assert out == ["V0_then_T10000", "V5000_then_T10000"]
    assert rules.detect_sequence(_breach(spark, [(v, 0), (t, 29_999)])).count() == 1
    assert rules.detect_sequence(_breach(spark, [(v, 0), (t, 30_000)])).count() == 0


def test_detect_sequence_matches_brute_force(spark):
    rnd = random.Random(5)
    rows, ts = [], 0
    for _ in range(400):
        ts += rnd.choice([0, 500, 3_000, 12_000, 40_000])
        rows.append((rnd.choice([rules.VIBRATION_RULE, rules.TEMPERATURE_RULE]), ts))
    expected = set()
    for i, (rule, t0) in enumerate(rows):
        if rule != rules.VIBRATION_RULE:
            continue
        nxt = next(((r, t) for r, t in rows[i + 1:] if r == rules.TEMPERATURE_RULE), None)
        if nxt and nxt[1] - t0 < 30_000:
            expected.add((i, rows.index(nxt, i + 1)))
    found = rules.detect_sequence(_breach(spark, rows, by_seq=True)).collect()
    assert {(int(r.vibration_event_id[1:]), r.seq) for r in found} == expected and len(found) == len(expected)


def test_points_and_line_protocol(spark):
    enriched = spark.createDataFrame(
        [("e1", 1, "a b,c", None, "rpm", 2.5, 1000, 1, None), ("e2", 2, "a b,c", None, "rpm", 3.5, 1000, 1, None)],
        "event_id string, seq bigint, asset_id string, device_class string, metric_name string, value double, "
        "event_ts bigint, quality_flag int, site_id int").withColumn("site_location", F.lit(None).cast("string"))
    pts = points.to_points(enriched).collect()
    assert len(pts) == 1 and pts[0].event_id == "e2" and pts[0].fields.site_location == "UNKNOWN"
    assert set(pts[0].tags) == {"asset_id", "metric_name"}
    line = points.export_line_protocol(points.to_points(enriched)).collect()[0].line
    assert line == 'device_telemetry,asset_id=a\\ b\\,c,metric_name=rpm quality=1i,site_location="UNKNOWN",value=3.5 1000'


def test_threshold_breaches_strict(spark):
    df = spark.createDataFrame([("e1", "p", "temperature", 80.0, 80.0, 3.8, 1, 1),
                                ("e2", "p", "temperature", 80.01, 80.0, 3.8, 2, 2),
                                ("e3", "p", "rpm", 2000.0, 80.0, 3.8, 3, 3)],
                               "event_id string, asset_id string, metric_name string, value double, "
                               "temp_threshold double, vibration_threshold double, event_ts bigint, seq bigint")
    assert [r.event_id for r in rules.threshold_breaches(df).collect()] == ["e2"]


def test_wear_bands_and_risk(spark):
    df = spark.createDataFrame([("vibration", v) for v in (3.0, 3.5, 4.2, 4.3)] + [("temperature", 90.0)],
                               "metric_name string, value double")
    assert [r.predictive_wear_score for r in scoring.wear_score(df, keep_all=True).collect()] == [0.05, 0.85, 0.85, 0.98, 0.05]
    coded = scoring.wear_score(df, bands=((3.0, 0.85),), keep_all=True).collect()
    assert [r.predictive_wear_score for r in coded] == [0.05, 0.85, 0.85, 0.85, 0.05]
    feats = spark.createDataFrame([("a", 1, 4.0, 85.0, 1.0), ("b", 1, 4.01, 20.0, 1.0), ("c", 1, 1.0, 85.01, 1.0),
                                   ("d", 1, 1.0, 85.01, None)],
                                  "asset_id string, window_end bigint, vibration double, temperature double, "
                                  "pressure double")
    risk = {r.asset_id: (r.time_to_failure_hours, r.risk_probability, r.action) for r in scoring.failure_risk(feats).collect()}
    assert risk == {"a": (240.0, 0.02, "OPERATE_NORMAL"), "b": (8.5, 0.94, "SCHEDULE_MAINTENANCE"),
                    "c": (8.5, 0.94, "SCHEDULE_MAINTENANCE"), "d": (None, None, None)}


def test_with_event_time_adds_timestamp(spark):
    df = spark.createDataFrame([("a", 1_793_232_000_000)], "asset_id string, event_ts bigint")
    row = ingest.with_event_time(df).collect()[0]
    assert row.event_time.isoformat().startswith("2026-10-29T00:00")


@pytest.mark.parametrize("text", ["{} xyz", "{}{}", "{}}", "{}]", "{'a': 1}", "{},{}", "[{}]", "", "{", '{"a":1}] {}',
                                  '{"a":1}],[{"c":1}', '{"a":1},{"a":2}] x'])
def test_only_one_complete_object_is_json(spark, text):
    """Corrupted payloads made up for this test."""
    from gearwatch.functions import jsontypes
    from gearwatch.schemas import CORRUPT
    df = spark.createDataFrame([(text,), ('{"a": 1} ',)], "payload string")
    parsed = jsontypes.with_parsed(df, T.StructType.fromDDL(f"a variant, {CORRUPT} string"), "p")
    rows = parsed.select("payload", jsontypes.is_malformed(F.col("p")).alias("bad")).collect()
    assert [row["bad"] for row in rows] == [True, False]


def test_payloads_are_parsed_once(spark, data_dir):
    cleaned = ingest.clean_readings(tables.device_messages(spark, f"{data_dir}/sf0.001"))
    assert cleaned._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1


def test_dates_are_utc_in_any_session(spark):
    from gearwatch.functions.epoch import utc_date
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert str(spark.range(1).select(utc_date(F.lit(86_400_000)).alias("d")).first()["d"]) == "1970-01-02"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
