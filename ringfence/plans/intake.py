"""Jobs over the intake event log and the person registry: point-in-time counters,
pseudonymization, national id checks and applicant enrichment."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringfence.functions import national_id as nid
from ringfence.functions.hashing import short_sha256
from ringfence.functions.text import strip_space
from ringfence.operators import counters
from ringfence.operators.components import connected_components, links_in_time
from ringfence.session import new_output_dir
from ringfence.sources.tables import read_distinct, read_table

APPLICANT = "national_id"
ORDER_TS = "ts"
TIEBREAK = "application_id"


def intake_events(spark: SparkSession, folder: str) -> DataFrame:
    """One row per application of the intake log, with its raw identifiers."""
    return read_distinct(spark, folder, "application_log").select(
        "application_id", "ts", "national_id", "device_id", "ip_address", "status", "channel")


def counter_input(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The de-duplicated events, narrowed to ``columns`` and persisted.

    Counter jobs read their events in several branches (keyed and unkeyed
    rows, bucket totals, first sightings); persisting the narrow projection
    lets every branch read it instead of scanning and de-duplicating the log
    again.
    """
    return intake_events(spark, folder).select(*columns).persist(StorageLevel.MEMORY_AND_DISK)


def _is_rejection():
    return F.coalesce(F.lower(strip_space("status")) == "rejected", F.lit(False))


def add_trailing_counts(events: DataFrame) -> DataFrame:
    return counters.trailing_counts(events, APPLICANT, ORDER_TS, {
        "multiple_applications_last_1h": counters.MICROS_PER_HOUR,
        "multiple_applications_last_24h": counters.MICROS_PER_DAY,
    })


def reuse_by_application(events: DataFrame) -> DataFrame:
    return _side_by_side(*[
        counters.running_count(events.select(TIEBREAK, ORDER_TS, key), key, ORDER_TS, TIEBREAK, name).select(TIEBREAK, name)
        for key, name in (("device_id", "device_reuse_count"), ("ip_address", "ip_reuse_count"))])


def shared_identity_by_application(events: DataFrame) -> DataFrame:
    return _side_by_side(*[
        counters.distinct_so_far(events.select(TIEBREAK, ORDER_TS, APPLICANT, key), key, APPLICANT, ORDER_TS, TIEBREAK, name).select(TIEBREAK, name)
        for key, name in (("device_id", "shared_device_with_other_iin_count"), ("ip_address", "shared_ip_with_other_iin_count"))])


def _side_by_side(left: DataFrame, right: DataFrame) -> DataFrame:
    """Two counters of the same applications.  Each is computed from the events alone: one on
    top of the other would compute the first again for every branch of the second."""
    right = right.withColumnRenamed(TIEBREAK, "_rf_id")
    return left.join(right, F.col(TIEBREAK).eqNullSafe(F.col("_rf_id"))).drop("_rf_id")


def add_prior_history(events: DataFrame) -> DataFrame:
    return counters.running_count(
        events, APPLICANT, ORDER_TS, TIEBREAK, "previous_applications_count", inclusive=False,
        values={"previous_applications_count": F.lit(1),
                "previous_rejections_count": _is_rejection().cast("long")})


def trailing_counts(spark: SparkSession, folder: str) -> DataFrame:
    events = counter_input(spark, folder, "application_id", "ts", APPLICANT)
    return add_trailing_counts(events).select(
        "application_id", "multiple_applications_last_1h", "multiple_applications_last_24h")


def reuse_counts(spark: SparkSession, folder: str) -> DataFrame:
    events = counter_input(spark, folder, "application_id", "ts", "device_id", "ip_address")
    return reuse_by_application(events)


def shared_identity_counts(spark: SparkSession, folder: str) -> DataFrame:
    events = counter_input(spark, folder, "application_id", "ts", APPLICANT, "device_id",
                           "ip_address")
    return shared_identity_by_application(events)


def prior_history(spark: SparkSession, folder: str) -> DataFrame:
    events = counter_input(spark, folder, "application_id", "ts", APPLICANT, "status")
    return add_prior_history(events).select(
        "application_id", "previous_applications_count", "previous_rejections_count")


COUNTER_COLUMNS = [
    "multiple_applications_last_1h", "multiple_applications_last_24h", "device_reuse_count",
    "ip_reuse_count", "shared_device_with_other_iin_count", "shared_ip_with_other_iin_count",
    "previous_applications_count", "previous_rejections_count",
]


def counter_features(events: DataFrame) -> DataFrame:
    """All counters per application, identifiers replaced by their short hashes.

    Each counter family is computed on its own narrow projection of the events
    and keyed by application id; the families are then joined on that id.
    Chaining the families instead would nest every earlier stage twice inside
    the next one, so the plan would grow exponentially with the number of
    counters.
    """
    key = "application_id"
    trailing = add_trailing_counts(events.select(key, ORDER_TS, APPLICANT)).select(
        key, "multiple_applications_last_1h", "multiple_applications_last_24h")
    reuse, shared = reuse_by_application(events), shared_identity_by_application(events)
    history = add_prior_history(events.select(key, ORDER_TS, APPLICANT, "status")).select(
        key, "previous_applications_count", "previous_rejections_count")
    hashed = events.select(
        key, "ts",
        short_sha256("national_id").alias("iin_hash"),
        short_sha256("device_id").alias("device_id_hash"),
        short_sha256("ip_address").alias("ip_address_hash"))
    out = hashed
    for part in (trailing, reuse, shared, history):
        out = out.join(part, on=key, how="left")
    return out.select(key, "ts", "iin_hash", "device_id_hash", "ip_address_hash", *COUNTER_COLUMNS)


def log_counter_features(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the pseudonymized counter table (no raw identifiers) and return it as written."""
    table = counter_features(counter_input(spark, folder, "application_id", "ts", APPLICANT,
                                           "device_id", "ip_address", "status"))
    out_dir = out_dir or new_output_dir(spark, "log_counter_features")
    table.write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def pseudonymize(events: DataFrame) -> DataFrame:
    return events.select(
        "application_id", "ts",
        short_sha256("national_id").alias("iin_hash"),
        short_sha256("device_id").alias("device_id_hash"),
        short_sha256("ip_address").alias("ip_address_hash"),
        "status", "channel")


def pseudonymize_application_log(spark: SparkSession, folder: str,
                                 out_dir: str | None = None) -> DataFrame:
    """Write the log with hashed identifiers only, and return it as written."""
    table = pseudonymize(intake_events(spark, folder))
    out_dir = out_dir or new_output_dir(spark, "pseudonymized_application_log")
    table.write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def national_id_audit(spark: SparkSession, folder: str) -> DataFrame:
    people = read_table(spark, folder, "applicants")
    c = F.col("national_id")
    ok = nid.well_formed(c)
    expected = F.when(ok, nid.check_digit(F.substring(c, 1, 11)))
    return people.select(
        "applicant_id", ok.alias("well_formed"), expected.alias("expected_check"),
        F.coalesce(ok & (F.substring(c, 12, 1).cast("int") == expected), F.lit(False))
        .alias("check_ok"))


def rebuild_national_ids(spark: SparkSession, folder: str) -> DataFrame:
    people = read_table(spark, folder, "applicants")
    c = F.col("national_id")
    serial = F.when(nid.well_formed(c), F.substring(c, 8, 4))
    # The 11-digit head is its own column so the check digit reads it, not its expression.
    staged = people.select("applicant_id", "national_id",
                           nid.id_head(F.col("birth_date"), F.col("gender"), serial).alias("_head"))
    rebuilt = nid.with_check_digit("_head")
    return staged.select("applicant_id", rebuilt.alias("rebuilt_id"),
                         F.when(F.col("_head").isNotNull(), rebuilt == c).alias("matches"))


def registry_keys(people: DataFrame) -> DataFrame:
    """One registered person per hashed national id: earliest registration, then smallest id."""
    key = short_sha256(F.regexp_replace(F.col("national_id"), "[ -]", ""))
    pick = F.min(F.struct("registered_at", "applicant_id", "birth_date", "home_region"))
    return (people.groupBy(key.alias("_rf_key")).agg(pick.alias("_p"))
                  .select("_rf_key", "_p.applicant_id", "_p.birth_date",
                          strip_space(F.col("_p.home_region")).alias("home_region")))


def applicant_profile_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    apps = read_distinct(spark, folder, "loan_applications").select("application_id", "iin_hash")
    keys = registry_keys(read_table(spark, folder, "applicants"))
    joined = apps.join(keys, apps["iin_hash"] == keys["_rf_key"], "left")
    return joined.select("application_id", "applicant_id", "birth_date", "home_region",
                         F.col("_rf_key").isNotNull().alias("matched"))


def _is_shared_address(address: str) -> Column:
    """Whether it is one that carriers share among unrelated customers: 100.64.0.0/10."""
    parts = F.split(address, r"\.")
    return (F.get(parts, F.lit(0)) == "100") & F.get(parts, F.lit(1)).try_cast("int").between(64, 127)


def device_ring_components(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Rings: applicants chained by submissions from one device or address within an hour.

    Writes the members of every ring (applicant hash and ring id) and returns one row per
    ring with the submissions, applications and frauds of its members.
    """
    log = read_distinct(spark, folder, "application_log").select(
        short_sha256("national_id").alias("applicant"), "device_id", "ip_address", "ts")
    # The hash has 64 bits, so it is a number too.
    events = log.withColumn("node", F.conv("applicant", 16, -10).cast("long"))
    private = events.where(~F.coalesce(_is_shared_address("ip_address"), F.lit(False)))
    links = links_in_time(events, "device_id", "node", "ts", 3600).union(links_in_time(private, "ip_address", "node", "ts", 3600))
    components = connected_components(links)
    applicants = log.groupBy("applicant").agg(F.count("*").alias("submissions")).withColumn(
        "node", F.conv("applicant", 16, -10).cast("long"))
    joined = components.join(applicants, "node")
    rings = joined.groupBy("component").agg(F.min("applicant").alias("ring_id"))
    out_dir = out_dir or new_output_dir(spark, "device_rings")
    joined.join(rings, "component").select("applicant", "ring_id", "submissions").write.parquet(f"{out_dir}/members")
    members = spark.read.parquet(f"{out_dir}/members")
    outcomes = read_distinct(spark, folder, "loan_applications").groupBy(F.col("iin_hash").alias("applicant")).agg(
        F.count("*").alias("applications"), F.count_if(F.col("is_fraud") == 1).alias("frauds"))
    found = members.join(outcomes, "applicant", "left").groupBy("ring_id").agg(
        F.count("*").alias("applicants"), F.sum("submissions").alias("submissions"),
        F.coalesce(F.sum("applications"), F.lit(0)).alias("applications"), F.coalesce(F.sum("frauds"), F.lit(0)).alias("fraud_applications"))
    return found.withColumn("fraud_share", F.try_divide("fraud_applications", "applications"))
