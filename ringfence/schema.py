"""Column roles, table layouts and field rules of the fraud workload.

These lists are the single source of truth for every operator: the order of
features in the model, the columns of the labelled extract, and the bounds of
the scoring-request schema.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Columns of the labelled application extract, in table order.
EXTRACT_COLUMNS: list[tuple[str, T.DataType]] = [
    ("application_id", T.LongType()),
    ("submitted_at", T.TimestampType()),
    ("loaded_at", T.TimestampType()),
    ("is_fraud", T.IntegerType()),
    ("iin_hash", T.StringType()),
    ("age", T.LongType()),
    ("gender", T.StringType()),
    ("region", T.StringType()),
    ("employment_type", T.StringType()),
    ("monthly_income", T.DoubleType()),
    ("previous_applications_count", T.LongType()),
    ("previous_rejections_count", T.LongType()),
    ("email_domain", T.StringType()),
    ("phone_age_days", T.LongType()),
    ("phone_type", T.StringType()),
    ("requested_amount", T.DoubleType()),
    ("loan_term_days", T.LongType()),
    ("loan_type", T.StringType()),
    ("application_hour", T.LongType()),
    ("application_weekday", T.LongType()),
    ("device_id_hash", T.StringType()),
    ("device_reuse_count", T.LongType()),
    ("ip_address_hash", T.StringType()),
    ("ip_reuse_count", T.LongType()),
    ("proxy_flag", T.LongType()),
    ("vpn_flag", T.LongType()),
    ("tor_flag", T.LongType()),
    ("browser_type", T.StringType()),
    ("os_type", T.StringType()),
    ("time_to_fill_application_sec", T.LongType()),
    ("number_of_corrections", T.LongType()),
    ("copy_paste_ratio", T.DoubleType()),
    ("typing_speed", T.DoubleType()),
    ("multiple_applications_last_1h", T.LongType()),
    ("multiple_applications_last_24h", T.LongType()),
    ("shared_device_with_other_iin_count", T.LongType()),
    ("shared_ip_with_other_iin_count", T.LongType()),
    ("cluster_id", T.LongType()),
]
EXTRACT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EXTRACT_COLUMNS])
EXTRACT_COLUMN_NAMES = [n for n, _ in EXTRACT_COLUMNS]

# The 43-column labelled feature table (label first, derived columns last).
FEATURE_TABLE_COLUMNS = [
    "is_fraud", "iin_hash", "age", "gender", "region", "employment_type", "monthly_income",
    "previous_applications_count", "previous_rejections_count", "email_domain",
    "phone_age_days", "phone_type", "requested_amount", "loan_term_days", "loan_type",
    "application_hour", "application_weekday", "device_id_hash", "device_reuse_count",
    "ip_address_hash", "ip_reuse_count", "proxy_flag", "vpn_flag", "tor_flag",
    "browser_type", "os_type", "time_to_fill_application_sec", "number_of_corrections",
    "copy_paste_ratio", "typing_speed", "night_application_flag", "weekend_flag",
    "multiple_applications_last_1h", "multiple_applications_last_24h",
    "shared_device_with_other_iin_count", "shared_ip_with_other_iin_count", "cluster_id",
    "cluster_size", "cluster_fraud_ratio", "age_income_zscore", "region_income_zscore",
    "application_velocity_score", "anomaly_score",
]

# Model features: 29 numeric then 7 categorical, in configured order.
NUMERIC_FEATURES = [
    "age", "monthly_income", "previous_applications_count", "previous_rejections_count",
    "phone_age_days", "requested_amount", "loan_term_days", "application_hour",
    "application_weekday", "device_reuse_count", "ip_reuse_count", "proxy_flag", "vpn_flag",
    "tor_flag", "time_to_fill_application_sec", "number_of_corrections", "copy_paste_ratio",
    "typing_speed", "night_application_flag", "weekend_flag", "multiple_applications_last_1h",
    "multiple_applications_last_24h", "shared_device_with_other_iin_count",
    "shared_ip_with_other_iin_count", "cluster_id", "cluster_size", "age_income_zscore",
    "region_income_zscore", "application_velocity_score",
]
CATEGORICAL_FEATURES = [
    "region", "employment_type", "email_domain", "phone_type", "loan_type", "browser_type",
    "os_type",
]
FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES
LABEL = "is_fraud"

# Columns of the extract that are never model inputs.
DROPPED_COLUMNS = ["iin_hash", "gender", "device_id_hash", "ip_address_hash",
                   "cluster_fraud_ratio", "anomaly_score"]

# Cluster columns are planted from the label; the leak-free spec leaves them out.
LEAKY_FEATURES = ["cluster_id", "cluster_size"]

# Named feature groups of the neural scorer, each in feature-list order.
FEATURE_GROUPS: dict[str, list[str]] = {
    "identity": ["age", "monthly_income", "previous_applications_count",
                 "previous_rejections_count", "phone_age_days", "region", "employment_type",
                 "email_domain", "phone_type"],
    "loan": ["requested_amount", "loan_term_days", "application_hour", "application_weekday",
             "loan_type"],
    "device": ["device_reuse_count", "ip_reuse_count", "proxy_flag", "vpn_flag", "tor_flag",
               "browser_type", "os_type"],
    "behavioral": ["time_to_fill_application_sec", "number_of_corrections", "copy_paste_ratio",
                   "typing_speed", "night_application_flag", "weekend_flag",
                   "multiple_applications_last_1h", "multiple_applications_last_24h"],
    "network": ["shared_device_with_other_iin_count", "shared_ip_with_other_iin_count",
                "cluster_id", "cluster_size", "age_income_zscore", "region_income_zscore",
                "application_velocity_score"],
}


@dataclass(frozen=True)
class FieldRule:
    """Type and bounds of one field.  ``kind`` is ``int``, ``double`` or ``string``."""

    name: str
    kind: str
    low: float | None = None
    high: float | None = None
    low_open: bool = False
    default: object = None
    optional: bool = False


def _r(name, kind, low=None, high=None, low_open=False):
    return FieldRule(name, kind, low, high, low_open)


def _opt(name, kind, default, low=None, high=None):
    return FieldRule(name, kind, low, high, False, default, True)


# The scoring-request schema: 31 required fields and 7 optional ones with defaults.
REQUEST_FIELDS: list[FieldRule] = [
    _r("age", "int", 18, 100),
    _r("region", "string"),
    _r("employment_type", "string"),
    _r("monthly_income", "double", 0),
    _r("previous_applications_count", "int", 0),
    _r("previous_rejections_count", "int", 0),
    _r("email_domain", "string"),
    _r("phone_age_days", "int", 0),
    _r("phone_type", "string"),
    _r("requested_amount", "double", 0, None, True),
    _r("loan_term_days", "int", 0, None, True),
    _r("loan_type", "string"),
    _r("application_hour", "int", 0, 23),
    _r("application_weekday", "int", 0, 6),
    _r("device_reuse_count", "int", 0),
    _r("ip_reuse_count", "int", 0),
    _r("proxy_flag", "int", 0, 1),
    _r("vpn_flag", "int", 0, 1),
    _r("tor_flag", "int", 0, 1),
    _r("browser_type", "string"),
    _r("os_type", "string"),
    _r("time_to_fill_application_sec", "int", 0),
    _r("number_of_corrections", "int", 0),
    _r("copy_paste_ratio", "double", 0, 1),
    _r("typing_speed", "double", 0),
    _r("night_application_flag", "int", 0, 1),
    _r("weekend_flag", "int", 0, 1),
    _r("multiple_applications_last_1h", "int", 0),
    _r("multiple_applications_last_24h", "int", 0),
    _r("shared_device_with_other_iin_count", "int", 0),
    _r("shared_ip_with_other_iin_count", "int", 0),
    _opt("cluster_id", "int", -1),
    _opt("cluster_size", "int", 1, 0),
    _opt("cluster_fraud_ratio", "double", 0.0, 0, 1),
    _opt("age_income_zscore", "double", 0.0),
    _opt("region_income_zscore", "double", 0.0),
    _opt("application_velocity_score", "double", 1.0, 0, 10),
    _opt("anomaly_score", "double", 0.0, 0, 1),
]
REQUEST_FIELD_NAMES = [f.name for f in REQUEST_FIELDS]
OPTIONAL_REQUEST_FIELDS = [f for f in REQUEST_FIELDS if f.optional]

# Field rules of the labelled extract, checked before training.  A null is an
# error everywhere except in cluster_id.
EXTRACT_RULES: list[FieldRule] = [
    _r("is_fraud", "int", 0, 1),
    _r("age", "int", 18, 100),
    _r("region", "string"),
    _r("employment_type", "string"),
    _r("monthly_income", "double", 0),
    _r("previous_applications_count", "int", 0),
    _r("previous_rejections_count", "int", 0),
    _r("email_domain", "string"),
    _r("phone_age_days", "int", 0),
    _r("phone_type", "string"),
    _r("requested_amount", "double", 0, None, True),
    _r("loan_term_days", "int", 0, None, True),
    _r("loan_type", "string"),
    _r("application_hour", "int", 0, 23),
    _r("application_weekday", "int", 0, 6),
    _r("device_reuse_count", "int", 0),
    _r("ip_reuse_count", "int", 0),
    _r("proxy_flag", "int", 0, 1),
    _r("vpn_flag", "int", 0, 1),
    _r("tor_flag", "int", 0, 1),
    _r("browser_type", "string"),
    _r("os_type", "string"),
    _r("time_to_fill_application_sec", "int", 0),
    _r("number_of_corrections", "int", 0),
    _r("copy_paste_ratio", "double", 0, 1),
    _r("typing_speed", "double", 0),
    _r("multiple_applications_last_1h", "int", 0),
    _r("multiple_applications_last_24h", "int", 0),
    _r("shared_device_with_other_iin_count", "int", 0),
    _r("shared_ip_with_other_iin_count", "int", 0),
    FieldRule("cluster_id", "int", optional=True),
]

# Spark types of the request fields once decoded.
KIND_TYPES = {"int": T.LongType(), "double": T.DoubleType(), "string": T.StringType()}


@dataclass(frozen=True)
class FeatureSpec:
    """Which features a model uses, numeric first then categorical."""

    numeric: tuple[str, ...] = tuple(NUMERIC_FEATURES)
    categorical: tuple[str, ...] = tuple(CATEGORICAL_FEATURES)
    label: str = LABEL
    name: str = "full"
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    @property
    def features(self) -> list[str]:
        return list(self.numeric) + list(self.categorical)

    def without(self, columns, name: str) -> "FeatureSpec":
        drop = set(columns)
        return FeatureSpec(tuple(c for c in self.numeric if c not in drop),
                           tuple(c for c in self.categorical if c not in drop),
                           self.label, name)


FULL_SPEC = FeatureSpec()
LEAK_FREE_SPEC = FULL_SPEC.without(LEAKY_FEATURES, "leak_free")

# Training window: applications submitted before this instant (UTC) are the
# fit rows of time-split jobs; later ones are scored or evaluated.
TRAIN_CUTOFF = "2026-03-02 00:00:00"
