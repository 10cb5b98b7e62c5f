"""Well maintenance: reading store cleanup, daily sensor profiles, maintenance logs and costs,
note topics, event-aligned training table, maintenance-type classifier and savings.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import LDA
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import CountVectorizerModel, IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.time import month_key, parse_date, parse_datetime
from tessera.operators import evaluation, profile, sensors, tables, text
from tessera.plans.reports import report
from tessera.session import bounded_broadcast, cut_lineage, run_dir
from tessera.sources.catalog import register_external
from tessera.sources.files import read_table, save_table

TAGS_MAX_ROWS = 100_000
# Maintenance types, in the order topics are tested.
TYPES = ["Corrective", "Preventive", "Healthy"]
UNKNOWN = "Unknown"
# Failures are preceded by the previous day's readings; every other event by the same day's.
LAG_DAYS = {"Corrective": 1}
TOPIC_SHARE = 0.6
VOCAB_SIZE = 50
LDA_ITERATIONS = 10
LDA_SEED = 11
# Words that identify each topic: failure and repair, planned service, inspections with nothing found.
ANCHORS = {
    "Corrective": ["repair", "failure", "failed", "tripped", "seized", "collapsed", "sheared", "overheated",
                   "offline", "replaced", "swapped", "restarted", "leak", "broken", "fault"],
    "Preventive": ["planned", "service", "preventive", "overhaul", "lubrication", "lubricated", "greased", "filter",
                   "change", "tightened"],
    "Healthy": ["check", "inspection", "survey", "visual", "quarterly", "walk", "nothing", "ok", "nominal", "normal",
                "report"],
}
# Cost of a correctly predicted event by type; None keeps the billed cost.
POLICY = {"Healthy": 0, "Corrective": 30000, "Preventive": None}
SPLIT_SEED = 2024
FOREST_GRID = {"maxDepth": [5, 10, 15], "numTrees": [20, 25, 30]}
# Forests tuned at a time: one alone runs many short jobs that leave most cores idle.
FOREST_PARALLEL = 4


def _tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return bounded_broadcast(read_table(spark, data_dir, "tag_map"), TAGS_MAX_ROWS)


def sensor_names(spark: SparkSession, data_dir: str) -> list[str]:
    """Sensor names of the lookup, in tag order (a small, bounded dimension)."""
    return [r[0] for r in read_table(spark, data_dir, "tag_map").orderBy("tag_id").select("sensor_name").collect()]


def load_readings(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Clean reading table (latest version per well, tag and time) and quarantined rows."""
    good, bad = sensors.validate_readings(read_table(spark, data_dir, "sensor_readings"), _tags(spark, data_dir))
    return sensors.latest_readings(good), bad


def stored_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean reading table, written to a new folder of the shared one with the quarantine beside it."""
    paths = write_reading_store(spark, data_dir, run_dir(spark, "readings"))
    report("sensor_reading_load", **paths)
    return spark.read.parquet(paths["readings"])


def sensor_reading_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated readings, one per well, tag and time, latest load wins."""
    return load_readings(spark, data_dir)[0]


def write_reading_store(spark: SparkSession, data_dir: str, out_dir: str, current: str | None = None) -> dict[str, str]:
    """The load job: quarantine bad rows and upsert good ones into the clean reading table.

    With ``current`` (a previous clean table) the result equals one run over
    old and new rows together. The new table goes to a fresh folder.
    """
    good, bad = sensors.validate_readings(read_table(spark, data_dir, "sensor_readings"), _tags(spark, data_dir))
    prev = spark.read.parquet(current) if current else None
    clean = sensors.latest_readings(good, prev)
    return {"quarantine": save_table(bad, f"{out_dir}/quarantine", mode="append"),
            "readings": save_table(clean, f"{out_dir}/readings")}


#: How text fields are kept whole: quoted, with quotes doubled, white space left alone and a zero character for NULL.
_WHOLE_TEXT = {"quote": '"', "escape": '"', "quoteAll": "true", "emptyValue": "", "nullValue": "\0", "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
_MICROSECONDS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
#: Format, options and columns of the raw well files, each in a folder of its name.
WELL_FILES = {
    "sensor_readings": ("json", _MICROSECONDS, "well_id bigint, tag_id int, record_time string, value double, loaded_at timestamp_ntz"),
    "tag_map": ("json", {}, "sensor_name string, tag_id bigint"),
    "maint_costs": ("csv", {"sep": ",", **_WHOLE_TEXT}, "well_id bigint, maint_date string, cost int"),
    "maint_notes": ("csv", {"sep": "|", **_WHOLE_TEXT}, "well_id bigint, maint_date string, note string, duration int"),
}


def well_history(readings: DataFrame, tags: DataFrame, notes: DataFrame, costs: DataFrame) -> DataFrame:
    """One row per well and day with a valid reading, a note or a cost.

    Notes and costs whose date does not parse drop out; repeated ones all count. Sums are
    NULL where there is nothing to add up.
    """
    key = ["well_id", "day"]
    good, _ = sensors.validate_readings(readings, bounded_broadcast(tags, TAGS_MAX_ROWS))
    read = sensors.latest_readings(good).groupBy("well_id", F.to_date("record_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_readings"), F.count_if(F.col("value") == 0).alias("n_zero"))
    dated = lambda df: df.withColumn("day", parse_date(F.col("maint_date"))).filter("day IS NOT NULL").groupBy(*key)
    noted = dated(notes).agg(F.array_sort(F.collect_list("note")).alias("notes"), F.sum("duration").alias("total_duration"))
    billed = dated(costs).agg(F.sum("cost").alias("total_cost"))
    return read.join(noted, key, "full").join(billed, key, "full").select(
        *key, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_readings", "n_zero")],
        F.coalesce("notes", F.array().cast("array<string>")).alias("notes"), "total_duration", "total_cost")


def import_well_history(spark: SparkSession, folder: str, database: str, out_dir: str) -> DataFrame:
    """Register the raw files in ``folder`` as tables of ``database`` and store the daily history.

    The files stay where they are; the tables can be queried, and dropping them leaves the files.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    tables_ = {name: register_external(spark, f"{database}.{name}", f"{folder}/{name}", kind, columns, options) for name, (kind, options, columns) in WELL_FILES.items()}
    history = well_history(tables_["sensor_readings"], tables_["tag_map"], tables_["maint_notes"], tables_["maint_costs"])
    report("well_history_import", database=database, folder=out_dir)
    return spark.read.parquet(save_table(history, f"{out_dir}/well_history"))


def reading_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected readings per well and reason (unparseable time, unknown tag, or both)."""
    _, bad = load_readings(spark, data_dir)
    time_ok = parse_datetime(F.col("record_time")).isNotNull()
    known = read_table(spark, data_dir, "tag_map").select(F.col("tag_id").cast("long").alias("_tag")).distinct()
    tagged = bad.join(F.broadcast(known), bad["tag_id"].cast("long") == known["_tag"], "left")
    reason = (F.when(~time_ok & F.col("_tag").isNull(), "bad_time_and_tag")
              .when(~time_ok, "bad_time").otherwise("unknown_tag"))
    return tagged.groupBy("well_id", reason.alias("reason")).agg(F.count(F.lit(1)).alias("n"))


def daily_sensor_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean of every sensor on every well, with sensor names."""
    d = sensors.daily_means(sensor_reading_load(spark, data_dir), _tags(spark, data_dir))
    return d.select("well_id", "tag_id", "sensor_name", "day", "value", "n_readings", "n_zero")


def sensor_shutdown_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which all values of a well are 0, with each sensor's mean of the day before.

    Days without any value are no shutdowns. A well has one row per day, so the look back
    is a window over its calendar and readings are shuffled only as partial sums.
    """
    readings = sensor_reading_load(spark, data_dir)
    per_sensor = readings.groupBy("well_id", "tag_id", F.to_date("record_time").alias("day")).agg(
        F.avg("value").alias("value"), F.count("value").alias("n"), F.count_if(F.col("value") != 0).alias("running"))
    tags = _tags(spark, data_dir).select("sensor_name", "tag_id").distinct().orderBy("tag_id", "sensor_name").collect()
    means = {t.sensor_name: F.max(F.when(F.col("tag_id") == t.tag_id, F.col("value"))) for t in tags}
    days = per_sensor.groupBy("well_id", "day").agg(
        F.count_if(F.col("n") > 0).alias("n_sensors"), F.sum("running").alias("running"), *[v.alias(k) for k, v in means.items()])
    before = Window.partitionBy("well_id").orderBy("day")
    is_next = F.lag("day").over(before) == F.date_sub("day", 1)
    days = days.withColumns({k: F.when(is_next, F.lag(f"`{k}`").over(before)) for k in means})
    return days.filter((F.col("n_sensors") > 0) & (F.col("running") == 0)).select("well_id", "day", "n_sensors", *[f"`{k}`" for k in means])


def sensor_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles and range of daily means per sensor, shutdown (zero) days left out."""
    d = daily_sensor_means(spark, data_dir).filter(F.col("value").isNotNull() & (F.col("value") != 0))
    b = profile.box_stats(d.select("sensor_name", "value"), ["value"], by=["sensor_name"], whisker=None)
    return b.select("sensor_name", F.col("n").alias("n_days"), F.col("lower_whisker").alias("min_value"),
                    "q1", "median", "q3", F.col("upper_whisker").alias("max_value"))


def sensor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r between sensors over (well, day) daily means."""
    # The daily means are read twice (names that occur, then the pivot), so they are cached.
    d = daily_sensor_means(spark, data_dir).cache()
    names = sorted(r[0] for r in d.select("sensor_name").distinct().collect())
    wide = d.groupBy("well_id", "day").pivot("sensor_name", names).agg(F.first("value"))
    return profile.correlation_pairs(wide, names, "sensor_a", "sensor_b")


def _notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "maint_notes")


def _costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "maint_costs")


def maint_cost_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notes joined to billed costs on well and parsed date; repeats multiply."""
    n = _notes(spark, data_dir).withColumn("maint_date", parse_date(F.col("maint_date")))
    c = _costs(spark, data_dir).withColumn("maint_date", parse_date(F.col("maint_date")))
    j = n.filter(F.col("maint_date").isNotNull()).join(c.filter(F.col("maint_date").isNotNull()),
                                                      ["well_id", "maint_date"])
    return j.select("well_id", "maint_date", "note", "duration", "cost")


def monthly_maint_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total billed cost, rows and wells per calendar month."""
    c = _costs(spark, data_dir).withColumn("d", parse_date(F.col("maint_date"))).filter(F.col("d").isNotNull())
    return c.groupBy(month_key(F.col("d")).alias("month")).agg(
        F.sum("cost").cast("long").alias("cost"), F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("well_id").alias("n_wells"))


def maint_cost_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of billed cost and of note duration."""
    cost = profile.describe(_costs(spark, data_dir), ["cost"], name_col="measure")
    dur = profile.describe(_notes(spark, data_dir), ["duration"], name_col="measure")
    return cost.unionByName(dur).select("measure", F.col("n").cast("long"), "mean", "stddev", "min", "q1",
                                        "median", "q3", "max")


def cost_histogram_density(spark: SparkSession, data_dir: str, bins: int = 100) -> DataFrame:
    """100-bin histogram of cost from 0 to the maximum, with a Gaussian kernel density at bin centres."""
    costs = _costs(spark, data_dir).filter(F.col("cost").isNotNull()).select(F.col("cost").cast("double").alias("x"))
    moments = costs.agg(F.count(F.lit(1)).alias("total"), F.max("x").alias("hi"), F.stddev_samp("x").alias("sd"))
    stats = profile.with_scalars(moments, profile.exact_quantiles(costs, [], "x", [0.25, 0.75]))
    stats = stats.select("total", "hi", (F.lit(0.9) * F.least(F.col("sd"), (F.col("q1") - F.col("q0")) / 1.34)
                                     * F.pow(F.col("total"), -0.2)).alias("bw"))
    width = F.col("hi") / bins
    distinct = costs.groupBy("x").agg(F.count(F.lit(1)).alias("c"))
    # Each distinct value contributes to every bin centre: |distinct values| x bins rows, grown linearly.
    grid = profile.with_scalars(distinct, stats).withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    centre = (F.col("bin") - 0.5) * width
    # A zero bandwidth (all costs equal) gives no density rather than a division error.
    z = F.try_divide(centre - F.col("x"), F.col("bw"))
    per_bin = grid.groupBy("bin").agg(
        F.sum(F.col("c") * F.exp(-0.5 * z * z)).alias("_k"),
        F.sum(F.when(profile.bin_index(F.col("x"), F.lit(0.0), F.col("hi"), bins) == F.col("bin"), F.col("c"))
              .otherwise(0)).alias("n"),
        F.first("total").alias("total"), F.first("hi").alias("hi"), F.first("bw").alias("bw"))
    w = F.col("hi") / bins
    return per_bin.select(
        F.col("bin").cast("int"), ((F.col("bin") - 1) * w).alias("lo"), (F.col("bin") * w).alias("hi"),
        F.col("n").cast("long"), F.try_divide(F.col("n"), F.col("total") * w).alias("hist_density"),
        F.try_divide(F.col("_k"), F.col("total") * F.col("bw") * F.sqrt(F.lit(2 * 3.141592653589793))).alias("kde"))


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    j = maint_cost_join(spark, data_dir)
    return j.filter(F.col("cost").isNotNull() & F.col("duration").isNotNull()).select(
        F.col("cost").cast("double").alias("x"), F.col("duration").cast("double").alias("y"))


def kendall_tau_b(pairs: DataFrame) -> DataFrame:
    """Kendall's tau-b of integers x and y, exactly, without forming pairs of rows.

    Two different integers have one highest bit in which they differ: above it they are
    equal, and the larger one has it set. So rows are counted once for each bit of x and
    each bit of y, grouped by what stands above both. Within a group, rows with both bits
    set and rows with neither are concordant, and those with one of them are discordant.
    Every pair meets in exactly one group, all counts are partial sums, and the work is
    distinct (x, y) cells times the bits of both ranges.
    """
    cells = pairs.groupBy("x", "y").agg(F.count(F.lit(1)).alias("c"))
    low = cells.agg(F.min("x").alias("x0"), F.min("y").alias("y0"), (F.max("x") - F.min("x")).alias("dx"),
                    (F.max("y") - F.min("y")).alias("dy"))
    bits = profile.with_scalars(cells, low).select((F.col("x") - F.col("x0")).cast("long").alias("x"),
                                                   (F.col("y") - F.col("y0")).cast("long").alias("y"), "c", "dx", "dy")
    for v in ("x", "y"):
        # A range of d needs the bits 0 to floor(log2(d)).
        places = F.sequence(F.lit(0), F.floor(F.log2(F.greatest(F.col(f"d{v}"), F.lit(1)).cast("double"))).cast("int"))
        bits = bits.withColumn(f"{v}_bit", F.explode(places))
        shifted = F.call_function("shiftright", F.col(v), F.col(f"{v}_bit"))
        bits = bits.withColumns({f"{v}_above": F.floor(shifted / 2), f"{v}_set": shifted % 2})

    def rows(x: int, y: int) -> F.Column:
        return F.sum(F.when((F.col("x_set") == x) & (F.col("y_set") == y), F.col("c")).otherwise(0)).cast("double")

    met = bits.groupBy("x_bit", "x_above", "y_bit", "y_above").agg(
        (rows(0, 0) * rows(1, 1)).alias("conc"), (rows(0, 1) * rows(1, 0)).alias("disc"))
    s = met.agg(F.sum("conc").alias("conc"), F.sum("disc").alias("disc"))
    tx = cells.groupBy("x").agg(F.sum("c").alias("t")).agg(F.sum(F.col("t") * (F.col("t") - 1) / 2).alias("n1"))
    ty = cells.groupBy("y").agg(F.sum("c").alias("t")).agg(F.sum(F.col("t") * (F.col("t") - 1) / 2).alias("n2"))
    n = cells.agg(F.sum("c").alias("n"))
    allv = profile.with_scalars(profile.with_scalars(profile.with_scalars(n, s), tx), ty)
    n0 = F.col("n") * (F.col("n") - 1) / 2
    den = (n0 - F.col("n1")) * (n0 - F.col("n2"))
    sdiff = F.coalesce(F.col("conc"), F.lit(0)) - F.coalesce(F.col("disc"), F.lit(0))
    return allv.select(F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
                       F.when(den > 0, sdiff / F.sqrt(den)).alias("tau_b"))


def cost_duration_tau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kendall tau-b of cost against duration over joined notes and costs."""
    return kendall_tau_b(_pairs(spark, data_dir))


def cost_duration_joint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of (cost bin, duration) cells; 10 equal-width cost bins."""
    p = _pairs(spark, data_dir)
    rng = p.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    b = profile.with_scalars(p, rng).select(profile.bin_index(F.col("x"), F.col("lo"), F.col("hi"), 10).alias("cost_bin"),
                                            F.col("y").cast("int").alias("duration"))
    return b.groupBy("cost_bin", "duration").agg(F.count(F.lit(1)).alias("n"))


def note_terms(notes: DataFrame) -> DataFrame:
    """Tokens, stop-word-free terms and adjacent word pairs of each note row."""
    stop = text.english_stop_words()
    tok = notes.withColumn("tokens", text.tokenize(F.col("note")))
    terms = tok.withColumn("terms", text.remove_stop_words(F.col("tokens"), stop))
    return terms.withColumn("bigrams", text.ngrams(F.col("terms"), 2))


def maint_note_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens, terms and word pairs, one row per note row."""
    return note_terms(_notes(spark, data_dir)).select("well_id", "maint_date", "tokens", "terms", "bigrams")


def maint_term_vocabulary(spark: SparkSession, data_dir: str, size: int = VOCAB_SIZE) -> DataFrame:
    """The most frequent word pairs, with corpus and note counts; rank is 0-based."""
    counts = text.term_counts(note_terms(_notes(spark, data_dir)), "bigrams")
    top = counts.orderBy(F.col("n_occurrences").desc(), F.col("term")).limit(size)
    w = Window.orderBy(F.col("n_occurrences").desc(), F.col("term"))
    return top.select("term", (F.row_number().over(w) - 1).cast("int").alias("rank"), "n_occurrences", "n_notes")


def _vocabulary(spark: SparkSession, data_dir: str) -> list[str]:
    return [r.term for r in maint_term_vocabulary(spark, data_dir).orderBy("rank").collect()]


def name_topics(topic_terms: list[list[tuple[str, float]]]) -> list[str]:
    """Name each topic by anchor words: the assignment of names to topics with the highest total weight."""
    def score(terms, name):
        return sum(wt for term, wt in terms if any(a in term.split() for a in ANCHORS[name]))

    k = len(topic_terms)
    best, best_score = None, None
    for perm in permutations(TYPES, k):
        s = sum(score(topic_terms[i], perm[i]) for i in range(k))
        if best_score is None or s > best_score:
            best, best_score = perm, s
    return list(best)


def fit_topics(spark: SparkSession, data_dir: str, model_dir: str | None = None):
    """Count vectors of vocabulary word pairs per dated note, a 3-topic LDA, and the topic names."""
    vocab = _vocabulary(spark, data_dir)
    notes = note_terms(_notes(spark, data_dir)).withColumn("maint_date", parse_date(F.col("maint_date"))).filter(
        F.col("maint_date").isNotNull())
    cv = CountVectorizerModel.from_vocabulary(vocab, inputCol="bigrams", outputCol="features")
    docs = cv.transform(notes).cache()
    lda = LDA(k=len(TYPES), maxIter=LDA_ITERATIONS, seed=LDA_SEED, optimizer="online")
    model = lda.fit(docs)
    topics = model.describeTopics(maxTermsPerTopic=len(vocab)).orderBy("topic").collect()
    topic_terms = [[(vocab[i], float(w)) for i, w in zip(t.termIndices, t.termWeights)] for t in topics]
    names = name_topics(topic_terms)
    report("maint_topics", top_terms={names[i]: [t for t, _ in topic_terms[i][:5]] for i in range(len(names))})
    if model_dir:
        model.write().overwrite().save(f"{model_dir}/lda")
        cv.write().overwrite().save(f"{model_dir}/vocabulary")
    return model, docs, names


def label_topics(model, docs: DataFrame, names: list[str]) -> DataFrame:
    """Topic mix reordered to (Corrective, Preventive, Healthy) and the first share above 0.6."""
    mixed = model.transform(docs).withColumn("_mix", vector_to_array("topicDistribution"))
    mix = F.array(*[F.col("_mix")[names.index(t)] for t in TYPES])
    label = F.lit(UNKNOWN)
    for i in reversed(range(len(TYPES))):
        label = F.when(mix[i] > TOPIC_SHARE, F.lit(TYPES[i])).otherwise(label)
    return mixed.select("well_id", "maint_date", label.alias("maintenance_type"), mix.alias("topic_mix"), "duration")


def maint_topics(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Each dated note labelled Corrective, Preventive, Healthy or Unknown by its topic mix.

    The topic model is saved in ``model_dir``, by default a new folder of the shared one.
    """
    model, docs, names = fit_topics(spark, data_dir, model_dir or run_dir(spark, "maintenance", "topics"))
    return label_topics(model, docs, names)


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return maint_topics(spark, data_dir).select("well_id", "maint_date", "maintenance_type").distinct()


def maint_event_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed events paired with the daily sensor means of the day that precedes them."""
    daily = daily_sensor_means(spark, data_dir).select("well_id", "day", "sensor_name", "value")
    a = sensors.align_events(_events(spark, data_dir), daily, LAG_DAYS)
    return a.select("well_id", "maint_date", "maintenance_type", "sensor_name", "day", "value")


def training_table(spark: SparkSession, data_dir: str, events: DataFrame | None = None) -> DataFrame:
    names = sensor_names(spark, data_dir)
    ev = cut_lineage(_events(spark, data_dir) if events is None else events)
    tags = _tags(spark, data_dir)
    good, _ = sensors.validate_readings(read_table(spark, data_dir, "sensor_readings"), tags)
    days = sensors.aligned_events(ev, LAG_DAYS).select("well_id", "day").distinct()
    readings = sensors.latest_readings(sensors.readings_of_days(good, bounded_broadcast(days)))
    return sensors.wide_event_table(ev, readings, tags, names, LAG_DAYS, ["well_id", "maint_date", "maintenance_type"])


def maint_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per event, one column per sensor: mean rounded reading on the aligned day."""
    return training_table(spark, data_dir)


def train_type_classifier(spark: SparkSession, data_dir: str, model_dir: str):
    """Tune a forest on the training part; save, reload and return the reloaded model and test rows."""
    names = sensor_names(spark, data_dir)
    # Tuning and every figure of the report read these rows; the readings are read once for all.
    table = cut_lineage(training_table(spark, data_dir).filter(F.col("maintenance_type") != UNKNOWN).na.fill(0.0, names))
    train, test = tables.split(table, [0.7, 0.3], SPLIT_SEED, key=["well_id", "maint_date", "maintenance_type"])
    train = train.cache()
    indexer = StringIndexer(inputCol="maintenance_type", outputCol="label", stringOrderType="frequencyDesc").fit(train)
    assembler = VectorAssembler(inputCols=names, outputCol="features")
    forest = RandomForestClassifier(seed=SPLIT_SEED)
    grid = ParamGridBuilder().addGrid(forest.maxDepth, FOREST_GRID["maxDepth"]).addGrid(
        forest.numTrees, FOREST_GRID["numTrees"]).build()
    tvs = TrainValidationSplit(estimator=forest, estimatorParamMaps=grid, trainRatio=0.8, seed=SPLIT_SEED,
                               parallelism=FOREST_PARALLEL, evaluator=MulticlassClassificationEvaluator(metricName="weightedFMeasure"))
    prepared = assembler.transform(indexer.transform(train))
    tuned = tvs.fit(prepared)
    back = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=indexer.labels)
    # The saved model scores rows without a label: assemble, predict, name the class.
    model = PipelineModel(stages=[assembler, tuned.bestModel, back])
    model.write().overwrite().save(f"{model_dir}/type_classifier")
    reloaded = PipelineModel.load(f"{model_dir}/type_classifier")
    scored = reloaded.transform(test)
    best = tuned.bestModel
    report("maint_type_classifier",
           best_params={"maxDepth": best.getMaxDepth(), "numTrees": best.getNumTrees},
           test_accuracy=evaluation.accuracy(scored, "maintenance_type", "predicted_type"),
           confusion=[tuple(r) for r in evaluation.confusion_matrix(scored, "maintenance_type", "predicted_type")
                      .orderBy("label", "prediction").collect()],
           importances=evaluation.feature_importances(best, names))
    train.unpersist()
    return reloaded, scored, names


def maint_type_classifier(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Held-out events with the predicted maintenance type and its probability."""
    _, scored, _ = train_type_classifier(spark, data_dir, model_dir or run_dir(spark, "maintenance", "models"))
    prob = F.array_max(vector_to_array("probability"))
    return scored.select("well_id", "maint_date", "maintenance_type", "predicted_type", prob.alias("probability"))


def maint_cost_savings(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Monthly actual, predicted and saved cost of the held-out events under the cost policy."""
    pred = maint_type_classifier(spark, data_dir, model_dir)
    c = _costs(spark, data_dir).withColumn("maint_date", parse_date(F.col("maint_date"))).filter(
        F.col("cost").isNotNull())
    rows = pred.join(c, ["well_id", "maint_date"]).withColumn(
        "predicted_cost", sensors.policy_cost("maintenance_type", "predicted_type", "cost", POLICY))
    monthly = cut_lineage(sensors.monthly_savings(rows, "maint_date", "cost", "predicted_cost"))
    tot = monthly.agg(F.sum("actual_cost").alias("a"), F.sum("predicted_savings").alias("s")).first()
    if tot["a"]:
        report("maint_cost_savings", total_saving=int(tot["s"]), saving_pct=100.0 * tot["s"] / tot["a"])
    return monthly


_VALID = """
valid AS (
  SELECT well_id, tag_id, strptime(record_time, '%Y-%m-%d %H:%M:%S') AS record_time, value, loaded_at
  FROM sensor_readings
  WHERE regexp_matches(record_time, '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}$')
    AND try_strptime(record_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND CAST(tag_id AS BIGINT) IN (SELECT tag_id FROM tag_map)),
latest AS (
  SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY well_id, tag_id, record_time
                                                ORDER BY loaded_at DESC, value DESC NULLS LAST) = 1)"""

# Clean reading table.
SENSOR_READING_LOAD_SQL = f"WITH {_VALID} SELECT well_id, tag_id, record_time, value, loaded_at FROM latest"

_DAILY = f"""{_VALID},
daily AS (
  SELECT l.well_id, CAST(l.tag_id AS BIGINT) AS tag_id, m.sensor_name, CAST(l.record_time AS DATE) AS day,
         avg(value) AS value, count(*) AS n_readings, count(*) FILTER (WHERE value = 0) AS n_zero
  FROM latest l JOIN tag_map m ON CAST(l.tag_id AS BIGINT) = m.tag_id GROUP BY ALL)"""

# Daily sensor means.
DAILY_SENSOR_MEANS_SQL = f"WITH {_DAILY} SELECT * FROM daily"

SENSORS = ["intake_pressure", "discharge_pressure", "motor_temp", "bearing_temp", "vibration_axial", "vibration_radial",
           "flow_rate", "motor_current", "oil_level", "casing_temp", "spare_probe"]

# Days on which all values of a well are 0, with the sensor means of the day before.
SENSOR_SHUTDOWN_DAYS_SQL = f"""WITH {_DAILY}, r AS ({SENSOR_READING_LOAD_SQL}),
s AS (SELECT well_id, CAST(record_time AS DATE) AS day, count(DISTINCT tag_id) FILTER (WHERE value IS NOT NULL) AS n_sensors
      FROM r GROUP BY ALL HAVING count(value) > 0 AND count(*) FILTER (WHERE value <> 0) = 0)
SELECT s.well_id, s.day, s.n_sensors, {", ".join(f"max(d.value) FILTER (WHERE d.sensor_name = '{n}') AS {n}" for n in SENSORS)}
FROM s LEFT JOIN daily d ON d.well_id = s.well_id AND d.day = s.day - 1 GROUP BY s.well_id, s.day, s.n_sensors"""

# Box-plot numbers of non-zero daily means per sensor.
SENSOR_BOX_STATS_SQL = f"""WITH {_DAILY}
SELECT sensor_name, count(*) AS n_days, min(value) AS min_value, quantile_cont(value, 0.25) AS q1,
       quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM daily WHERE value IS NOT NULL AND value <> 0 GROUP BY sensor_name"""

# Sensor-pair correlations over daily means.
SENSOR_CORRELATIONS_SQL = f"""WITH {_DAILY},
p AS (SELECT a.sensor_name AS sensor_a, b.sensor_name AS sensor_b, a.value AS x, b.value AS y
      FROM daily a JOIN daily b ON a.well_id = b.well_id AND a.day = b.day AND a.sensor_name < b.sensor_name)
SELECT sensor_a, sensor_b, count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n,
  CASE WHEN count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)))) END AS r
FROM p GROUP BY ALL"""

_JOIN = """
j AS (SELECT n.well_id, CAST(try_strptime(n.maint_date, '%Y-%m-%d') AS DATE) AS maint_date, n.note, n.duration, c.cost
      FROM maint_notes n JOIN maint_costs c ON n.well_id = c.well_id
       AND CAST(try_strptime(n.maint_date, '%Y-%m-%d') AS DATE) = CAST(try_strptime(c.maint_date, '%Y-%m-%d') AS DATE))"""

# Notes joined to costs.
MAINT_COST_JOIN_SQL = f"WITH {_JOIN} SELECT * FROM j"

# Monthly cost totals.
MONTHLY_MAINT_COST_SQL = """
SELECT strftime(CAST(try_strptime(maint_date, '%Y-%m-%d') AS DATE), '%Y%m') AS month,
       CAST(sum(cost) AS BIGINT) AS cost, count(*) AS n_rows, count(DISTINCT well_id) AS n_wells
FROM maint_costs WHERE try_strptime(maint_date, '%Y-%m-%d') IS NOT NULL GROUP BY 1"""

# Cost and duration summaries.
MAINT_COST_PROFILE_SQL = " UNION ALL ".join(f"""
SELECT '{m}' AS measure, count({m}) AS n, avg({m}) AS mean, stddev_samp({m}) AS stddev, CAST(min({m}) AS DOUBLE) AS min,
  quantile_cont({m}, 0.25) AS q1, quantile_cont({m}, 0.5) AS median, quantile_cont({m}, 0.75) AS q3,
  CAST(max({m}) AS DOUBLE) AS max FROM {t}""" for m, t in [("cost", "maint_costs"), ("duration", "maint_notes")])

# Cost histogram and kernel density.
COST_HISTOGRAM_DENSITY_SQL = """
WITH x AS (SELECT CAST(cost AS DOUBLE) AS x FROM maint_costs WHERE cost IS NOT NULL),
s AS (SELECT count(*) AS N, max(x) AS hi,
      0.9 * least(stddev_samp(x), (quantile_cont(x, 0.75) - quantile_cont(x, 0.25)) / 1.34) * pow(count(*), -0.2) AS bw FROM x),
b AS (SELECT CAST(r.bin AS INTEGER) AS bin, (r.bin - 1) * s.hi / 100 AS lo, r.bin * s.hi / 100 AS hi, s.N, s.bw, s.hi AS mx
      FROM s, range(1, 101) r(bin))
SELECT b.bin, b.lo, b.hi,
  count(*) FILTER (WHERE CASE WHEN b.mx = 0 THEN 1 ELSE least(greatest(CAST(floor(x.x / b.mx * 100) AS INTEGER) + 1, 1), 100) END = b.bin) AS n,
  count(*) FILTER (WHERE CASE WHEN b.mx = 0 THEN 1 ELSE least(greatest(CAST(floor(x.x / b.mx * 100) AS INTEGER) + 1, 1), 100) END = b.bin)
    / (b.N * (b.mx / 100)) AS hist_density,
  sum(exp(-0.5 * pow(((b.bin - 0.5) * b.mx / 100 - x.x) / b.bw, 2))) / (b.N * b.bw * sqrt(2 * pi())) AS kde
FROM b, x GROUP BY b.bin, b.lo, b.hi, b.N, b.mx, b.bw"""

# Kendall tau-b of cost and duration.
COST_DURATION_TAU_SQL = f"""WITH {_JOIN},
p AS (SELECT CAST(cost AS DOUBLE) AS x, CAST(duration AS DOUBLE) AS y FROM j WHERE cost IS NOT NULL AND duration IS NOT NULL),
i AS (SELECT row_number() OVER () AS id, x, y FROM p),
s AS (SELECT sum(sign(a.x - b.x) * sign(a.y - b.y)) AS s FROM i a JOIN i b ON a.id < b.id),
t AS (SELECT count(*) AS n FROM p),
tx AS (SELECT coalesce(sum(c * (c - 1) / 2), 0) AS n1 FROM (SELECT count(*) AS c FROM p GROUP BY x)),
ty AS (SELECT coalesce(sum(c * (c - 1) / 2), 0) AS n2 FROM (SELECT count(*) AS c FROM p GROUP BY y))
SELECT t.n, CASE WHEN (t.n * (t.n - 1) / 2 - n1) * (t.n * (t.n - 1) / 2 - n2) > 0
  THEN coalesce(s.s, 0) / sqrt((t.n * (t.n - 1) / 2 - n1) * (t.n * (t.n - 1) / 2 - n2)) END AS tau_b
FROM t, s, tx, ty"""

# Binned cost against duration.
COST_DURATION_JOINT_SQL = f"""WITH {_JOIN},
p AS (SELECT CAST(cost AS DOUBLE) AS x, duration AS y FROM j WHERE cost IS NOT NULL AND duration IS NOT NULL),
r AS (SELECT min(x) AS lo, max(x) AS hi FROM p)
SELECT CASE WHEN hi = lo THEN 1 ELSE least(greatest(CAST(floor((x - lo) / (hi - lo) * 10) AS INTEGER) + 1, 1), 10) END AS cost_bin,
       y AS duration, count(*) AS n FROM p, r GROUP BY ALL"""


# Rejected readings per well and reason.
READING_QUARANTINE_SQL = """
WITH r AS (
  SELECT well_id,
         regexp_matches(record_time, '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}$')
           AND try_strptime(record_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL AS time_ok,
         CAST(tag_id AS BIGINT) IN (SELECT tag_id FROM tag_map) AS tag_ok
  FROM sensor_readings)
SELECT well_id, CASE WHEN NOT time_ok AND NOT tag_ok THEN 'bad_time_and_tag' WHEN NOT time_ok THEN 'bad_time'
                     ELSE 'unknown_tag' END AS reason, count(*) AS n
FROM r WHERE NOT (time_ok AND tag_ok) GROUP BY ALL"""

# Daily history of each well.
WELL_HISTORY_SQL = f"""WITH {_VALID},
r AS (SELECT well_id, CAST(record_time AS DATE) AS day, count(*) AS n_readings, count(*) FILTER (WHERE value = 0) AS n_zero FROM latest GROUP BY ALL),
n AS (SELECT well_id, CAST(try_strptime(maint_date, '%Y-%m-%d') AS DATE) AS day, list_sort(list(note)) AS notes, CAST(sum(duration) AS BIGINT) AS total_duration
      FROM maint_notes GROUP BY ALL HAVING day IS NOT NULL),
c AS (SELECT well_id, CAST(try_strptime(maint_date, '%Y-%m-%d') AS DATE) AS day, CAST(sum(cost) AS BIGINT) AS total_cost
      FROM maint_costs GROUP BY ALL HAVING day IS NOT NULL)
SELECT well_id, day, coalesce(n_readings, 0) AS n_readings, coalesce(n_zero, 0) AS n_zero, coalesce(notes, []) AS notes, total_duration, total_cost
FROM r FULL JOIN n USING (well_id, day) FULL JOIN c USING (well_id, day)"""
