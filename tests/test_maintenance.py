import pytest
from pyspark.sql import functions as F

from tessera.plans import maintenance as m
from tests.helpers import assert_same_rows

CASES = [
    (m.sensor_reading_load, m.SENSOR_READING_LOAD_SQL),
    (m.daily_sensor_means, m.DAILY_SENSOR_MEANS_SQL),
    (m.sensor_shutdown_days, m.SENSOR_SHUTDOWN_DAYS_SQL),
    (m.sensor_box_stats, m.SENSOR_BOX_STATS_SQL),
    (m.sensor_correlations, m.SENSOR_CORRELATIONS_SQL),
    (m.maint_cost_join, m.MAINT_COST_JOIN_SQL),
    (m.monthly_maint_cost, m.MONTHLY_MAINT_COST_SQL),
    (m.maint_cost_profile, m.MAINT_COST_PROFILE_SQL),
    (m.cost_histogram_density, m.COST_HISTOGRAM_DENSITY_SQL),
    (m.cost_duration_tau, m.COST_DURATION_TAU_SQL),
    (m.cost_duration_joint, m.COST_DURATION_JOINT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), odd, sql)


def test_upsert_matches_single_run(spark, sf0001, scratch):
    readings = spark.read.parquet(sf0001 + "/sensor_readings.parquet")
    tags = spark.read.parquet(sf0001 + "/tag_map.parquet")
    from tessera.operators import sensors
    good, _ = sensors.validate_readings(readings, tags)
    early = good.filter(F.col("loaded_at") < F.lit("2025-06-01").cast("timestamp_ntz"))
    late = good.filter(F.col("loaded_at") >= F.lit("2025-06-01").cast("timestamp_ntz"))
    first = sensors.latest_readings(early)
    first.write.parquet(scratch + "/first")
    again = sensors.latest_readings(late, spark.read.parquet(scratch + "/first"))
    once = sensors.latest_readings(good)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, once.collect()), key=str)


def test_note_terms_rules(spark):
    # Made-up maintenance notes.
    notes = spark.createDataFrame([(1, "2025-01-01", "Pump  FAILED - replaced seal; no output!", 3),
                                   (1, "2025-01-02", "OK", 1)],
                                  "well_id long, maint_date string, note string, duration int")
    rows = m.note_terms(notes).orderBy("maint_date").collect()
    assert rows[0].tokens == ["pump", "failed", "replaced", "seal;", "no", "output"]
    assert rows[0].terms == ["pump", "failed", "replaced", "seal;", "output"]
    assert rows[0].bigrams == ["pump failed", "failed replaced", "replaced seal;", "seal; output"]
    assert rows[1].bigrams == []


def test_vocabulary_counts(spark, sf001):
    v = m.maint_term_vocabulary(spark, sf001).orderBy("rank").collect()
    assert len(v) == 50 and v[0].rank == 0
    occ = [r.n_occurrences for r in v]
    assert occ == sorted(occ, reverse=True)
    assert all(r.n_notes <= r.n_occurrences for r in v)


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_reading_quarantine_matches_sql(spark, data, request):
    d = request.getfixturevalue(data)
    assert_same_rows(m.reading_quarantine(spark, d), d, m.READING_QUARANTINE_SQL)


def test_classifier_finds_planted_sensors(spark, scratch):
    # At sf0.1 the held-out part has enough events; the smaller tables hold a handful.
    import os
    from tests.conftest import data_root
    from tessera.plans.reports import reported
    d = os.path.join(data_root(), "sf0.1")
    out = m.maint_type_classifier(spark, d, scratch).toPandas()
    majority = out.maintenance_type.value_counts().iloc[0] / len(out)
    accuracy = (out.maintenance_type == out.predicted_type).mean()
    assert accuracy > majority
    assert ((out.probability >= 0) & (out.probability <= 1)).all()
    top = {name for name, _, _ in reported("maint_type_classifier")["importances"][:4]}
    # Readings that rise before failures: discharge pressure, bearing temperature, radial vibration, motor current.
    assert len(top & {"discharge_pressure", "bearing_temp", "vibration_radial", "motor_current"}) >= 3
    assert os.path.isdir(os.path.join(scratch, "type_classifier"))


def test_training_works_through_the_readings_once(spark, sf0001, scratch, monkeypatch):
    # Made-up events: the first sensor tells the type, and each row that is computed is counted.
    computed = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(x):
        computed.add(1)
        return float(x)

    names = m.sensor_names(spark, sf0001)
    events = spark.range(90).select(F.col("id").alias("well_id"), F.lit("2025-01-01").cast("date").alias("maint_date"),
                                    F.element_at(F.array(*map(F.lit, m.TYPES)), (F.col("id") % 3 + 1).cast("int")).alias("maintenance_type"),
                                    counted.asNondeterministic()(F.col("id") % 3).alias(names[0]), *[F.lit(0.0).alias(n) for n in names[1:]])
    monkeypatch.setattr(m, "training_table", lambda *args: events)
    monkeypatch.setitem(m.FOREST_GRID, "maxDepth", [5])
    out = m.maint_type_classifier(spark, sf0001, scratch).collect()
    assert out and all(r.maintenance_type == r.predicted_type for r in out)
    assert computed.value == 90


def test_savings_score_each_event_once(spark, sf0001, monkeypatch):
    # Made-up predictions for every billed event, counted as they are computed.
    from tessera.plans.reports import reported
    computed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def healthy(x):
        computed.add(1)
        return "Healthy"

    billed = m._costs(spark, sf0001).withColumn("maint_date", m.parse_date(F.col("maint_date"))).filter("maint_date IS NOT NULL AND cost IS NOT NULL")
    events = billed.select("well_id", "maint_date").distinct().withColumn("maintenance_type", F.lit("Healthy")).localCheckpoint()
    monkeypatch.setattr(m, "maint_type_classifier", lambda *args: events.withColumn("predicted_type", healthy.asNondeterministic()("well_id")))
    rows = m.maint_cost_savings(spark, sf0001).collect()
    total = billed.agg(F.sum("cost")).first()[0]
    assert sum(r.actual_cost for r in rows) == sum(r.predicted_savings for r in rows) == total > 0
    assert all(r.predicted_cost == 0 for r in rows)
    assert reported("maint_cost_savings") == {"total_saving": total, "saving_pct": 100.0}
    assert computed.value == events.count()


def test_training_table_takes_the_latest_readings(spark, sf001):
    from tessera.operators import sensors
    daily = m.daily_sensor_means(spark, sf001)
    events = daily.select("well_id", F.date_add("day", 1).alias("maint_date"), F.element_at(F.array(*map(F.lit, m.TYPES)), (F.dayofyear("day") % 3 + 1).cast("int"))
                          .alias("maintenance_type")).filter(F.dayofyear("maint_date") % 5 == 0).distinct()
    names = m.sensor_names(spark, sf001)
    keys = ["well_id", "maint_date", "maintenance_type"]
    expected = sensors.wide_event_table(events, m.sensor_reading_load(spark, sf001), spark.read.parquet(f"{sf001}/tag_map.parquet"), names, m.LAG_DAYS, keys)
    found = m.training_table(spark, sf001, events)
    assert found.count() > 10
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))


def test_tau_matches_all_pairs(spark):
    # Made-up pairs with ties and negative numbers.
    rows = [(float(i * 37 % 23 - 9), float(i * 11 % 7 - 3)) for i in range(60)] + [(5.0, 5.0)] * 4
    met = [(a[0] - b[0]) * (a[1] - b[1]) for i, a in enumerate(rows) for b in rows[:i]]
    free = [sum(a[k] != b[k] for i, a in enumerate(rows) for b in rows[:i]) for k in (0, 1)]
    want = sum((m > 0) - (m < 0) for m in met) / (free[0] * free[1]) ** 0.5
    assert abs(m.kendall_tau_b(spark.createDataFrame(rows, "x double, y double")).first().tau_b - want) < 1e-12


def test_raw_files_give_the_history_of_the_tables(spark, odd, scratch):
    # Notes made up for this test, with everything that could break a line of text.
    texts = ['a|b', 'say "no"', '"', '""', 'back\\', '\\|"\\"', " two\nlines\r\nthree\r", "\t é  ", "", ",", "'", "#x", "null", "\\N"]
    tables = {name: spark.read.parquet(f"{odd}/{name}.parquet") for name in m.WELL_FILES}
    made_up = spark.createDataFrame([(7, "2024-02-03", t, None if i % 2 else i) for i, t in enumerate(texts)], "well_id long, maint_date string, note string, duration int")
    tables["maint_notes"] = tables["maint_notes"].union(made_up)
    for name, (kind, options, _) in m.WELL_FILES.items():
        tables[name].write.format(kind).options(**options).save(f"{scratch}/{name}")
    found = m.import_well_history(spark, scratch, "raw_wells", scratch)
    for name, table in tables.items():
        stored = spark.table(f"raw_wells.{name}").select(table.columns)
        assert sorted(map(str, stored.collect())) == sorted(map(str, table.collect())), name
    expected = m.well_history(tables["sensor_readings"], tables["tag_map"], tables["maint_notes"], tables["maint_costs"])
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
    day = found.filter("well_id = 7 AND day = DATE'2024-02-03'").first()
    assert set(texts) <= set(day.notes) and day.notes == sorted(day.notes) and day.total_duration >= 42
    spark.sql("DROP DATABASE raw_wells CASCADE")


def test_well_history_matches_sql(spark, sf0001):
    read = lambda name: spark.read.parquet(f"{sf0001}/{name}.parquet")
    history = m.well_history(read("sensor_readings"), read("tag_map"), read("maint_notes"), read("maint_costs"))
    assert_same_rows(history, sf0001, m.WELL_HISTORY_SQL)
