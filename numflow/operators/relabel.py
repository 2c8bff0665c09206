"""Broker management-bean names to metric names and labels, with the exporter's ordered rewrite rules.

A raw name looks like ``domain<type=T, name=N, key=value, ...><>Count``. Rules are tried in order; the
first whose pattern matches the whole name applies (greedy groups, Java regex, as Spark's own regex
functions use). The metric is the name template with ``$n`` replaced by group ``n``, then lower-cased;
label names and values are expanded the same way and not lower-cased, and a label whose value comes out
empty is left out. Names that match no rule are dropped (and can be listed with ``unmatched_names``).

Each rule becomes a ``regexp_replace`` of the whole name by its template, guarded by ``rlike``; the
guards are chained in a ``coalesce`` so a name stops at its first matching rule. Everything runs in the
JVM. Names repeat across reads, so the rules are applied to distinct names and the result is joined back.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from numflow.functions.labels import pairs_text


@dataclass(frozen=True)
class Rule:
    """One rewrite rule: whole-name pattern, name template, label templates and optional metric type."""

    pattern: str
    name: str
    labels: tuple[tuple[str, str], ...] = field(default_factory=tuple)
    type: str | None = None


# The broker exporter's rules, in their configured order: pattern, name template, label templates, type.
BROKER_RULES: tuple[Rule, ...] = (
    Rule(r"kafka.cluster<type=(.+), name=(.+), topic=(.+), partition=(.+)><>Value",
         "kafka_cluster_$1_$2", (("topic", "$3"), ("partition", "$4"))),
    Rule(r"kafka.log<type=Log, name=(.+), topic=(.+), partition=(.+)><>Value",
         "kafka_log_$1", (("topic", "$2"), ("partition", "$3"))),
    Rule(r"kafka.controller<type=(.+), name=(.+)><>(Count|Value)",
         "kafka_controller_$1_$2"),
    Rule(r"kafka.network<type=(.+), name=(.+)><>Value",
         "kafka_network_$1_$2"),
    Rule(r"kafka.network<type=(.+), name=(.+)PerSec, request=(.+)><>Count",
         "kafka_network_$1_$2_total", (("request", "$3"),)),
    Rule(r"kafka.network<type=(.+), name=(\w+), networkProcessor=(.+)><>Count",
         "kafka_network_$1_$2", (("request", "$3"),), "COUNTER"),
    Rule(r"kafka.network<type=(.+), name=(\w+), request=(\w+)><>Count",
         "kafka_network_$1_$2", (("request", "$3"),)),
    Rule(r"kafka.network<type=(.+), name=(\w+)><>Count",
         "kafka_network_$1_$2"),
    Rule(r"kafka.server<type=(.+), name=(.+)PerSec\w*, topic=(.+)><>Count",
         "kafka_server_$1_$2_total", (("topic", "$3"),)),
    Rule(r"kafka.server<type=(.+), name=(.+)PerSec\w*><>Count",
         "kafka_server_$1_$2_total", (), "COUNTER"),
    Rule(r"kafka.server<type=(.+), name=(.+), clientId=(.+), topic=(.+), partition=(.*)><>(Count|Value)",
         "kafka_server_$1_$2", (("clientId", "$3"), ("topic", "$4"), ("partition", "$5"))),
    Rule(r"kafka.server<type=(.+), name=(.+), topic=(.+), partition=(.*)><>(Count|Value)",
         "kafka_server_$1_$2", (("topic", "$3"), ("partition", "$4"))),
    Rule(r"kafka.server<type=(.+), name=(.+), topic=(.+)><>(Count|Value)",
         "kafka_server_$1_$2", (("topic", "$3"),), "COUNTER"),
    Rule(r"kafka.server<type=(.+), name=(.+), clientId=(.+), brokerHost=(.+), brokerPort=(.+)><>(Count|Value)",
         "kafka_server_$1_$2", (("clientId", "$3"), ("broker", "$4:$5"))),
    Rule(r"kafka.server<type=(.+), name=(.+), clientId=(.+)><>(Count|Value)",
         "kafka_server_$1_$2", (("clientId", "$3"),)),
    Rule(r"kafka.server<type=(.+), name=(.+)><>(Count|Value)",
         "kafka_server_$1_$2"),
    Rule(r"kafka.(\w+)<type=(.+), name=(.+)PerSec\w*><>Count",
         "kafka_$1_$2_$3_total"),
    Rule(r"kafka.(\w+)<type=(.+), name=(.+)PerSec\w*, topic=(.+)><>Count",
         "kafka_$1_$2_$3_total", (("topic", "$4"),), "COUNTER"),
    Rule(r"kafka.(\w+)<type=(.+), name=(.+)PerSec\w*, topic=(.+), partition=(.+)><>Count",
         "kafka_$1_$2_$3_total", (("topic", "$4"), ("partition", "$5")), "COUNTER"),
    Rule(r"kafka.(\w+)<type=(.+), name=(.+)><>(Count|Value)",
         "kafka_$1_$2_$3_$4", (), "COUNTER"),
    Rule(r"kafka.(\w+)<type=(.+), name=(.+), (\w+)=(.+)><>(Count|Value)",
         "kafka_$1_$2_$3_$6", (("$4", "$5"),)),
)


def _whole(pattern: str) -> str:
    return rf"\A(?:{pattern})\z"


def _expand(raw: Column, rule: Rule, template: str) -> Column:
    """The template with ``$n`` replaced by the rule's groups (templates hold no other '$' or '\\')."""
    if "$" not in template:
        return F.lit(template)
    return F.regexp_replace(raw, _whole(rule.pattern), template)


def _labels_text(raw: Column, rule: Rule) -> Column:
    """``name=value`` for the rule's non-empty labels, sorted by name, joined by ','.

    Label names written out in the rule are ordered here, once; only a rule with several computed
    label names needs the ordering at run time.
    """
    if not rule.labels:
        return F.lit("")
    computed = [k for k, _ in rule.labels if "$" in k]
    if not computed:
        parts = []
        for name, template in sorted(rule.labels):
            value = _expand(raw, rule, template)
            parts.append(F.when(value != "", F.concat(F.lit(f"{name}="), value)))
        return F.concat_ws(",", *parts)
    if len(rule.labels) == 1:
        name, template = rule.labels[0]
        value = _expand(raw, rule, template)
        return F.when(value != "", F.concat(_expand(raw, rule, name), F.lit("="), value)).otherwise(
            F.lit("")
        )
    return pairs_text([(_expand(raw, rule, k), _expand(raw, rule, v)) for k, v in rule.labels])


def rewrite(raw: Column, rules: Sequence[Rule] = BROKER_RULES) -> Column:
    """Struct (rule, metric, labels_text) of the first rule that matches the whole name, else NULL.

    Metric names may hold only letters, digits and ':', so any run of other characters becomes one '_'. Labels
    are taken as they are.
    """
    branches = []
    for index, rule in enumerate(rules):
        result = F.struct(
            F.lit(index).alias("rule"),
            F.regexp_replace(F.lower(_expand(raw, rule, rule.name)), "[^a-z0-9:]+", "_").alias("metric"),
            _labels_text(raw, rule).alias("labels_text"),
        )
        branches.append(F.when(raw.rlike(_whole(rule.pattern)), result))
    return F.coalesce(*branches)


def matches_any(raw: Column, rules: Sequence[Rule] = BROKER_RULES) -> Column:
    """True when any rule matches the whole name."""
    cond = F.lit(False)
    for rule in rules:
        cond = cond | raw.rlike(_whole(rule.pattern))
    return cond


def renamings(jmx: DataFrame, rules: Sequence[Rule] = BROKER_RULES) -> DataFrame:
    """One row per distinct matched raw name: (raw_name, metric, labels_text).

    The rewrite is guarded by the per-name read count, an aggregate output, so the optimizer keeps it
    above the aggregation: the rules run once per distinct name, not once per read.
    """
    names = jmx.groupBy("raw_name").agg(F.count(F.lit(1)).alias("_reads"))
    guarded = F.when(F.col("_reads") > 0, rewrite(F.col("raw_name"), rules))
    mapped = names.withColumn("_m", guarded).where(F.col("_m").isNotNull())
    return mapped.select(
        "raw_name", F.col("_m.metric").alias("metric"), F.col("_m.labels_text").alias("labels_text")
    )


def relabel(jmx: DataFrame, rules: Sequence[Rule] = BROKER_RULES) -> DataFrame:
    """Renamed samples: (ts, instance, metric, labels_text, value); unmatched names dropped.

    Repeated reads of the same (ts, instance, raw_name) count once. The rules run once per distinct name,
    and the reads are joined to the renamed names; the optimizer picks the join by the sizes it finds.
    """
    once = jmx.groupBy("ts", "instance", "raw_name").agg(F.max("value").alias("value"))
    return once.join(renamings(jmx, rules), "raw_name").select("ts", "instance", "metric", "labels_text", "value")


def unmatched_names(jmx: DataFrame, rules: Sequence[Rule] = BROKER_RULES) -> DataFrame:
    """Distinct raw names no rule matches, with their row count and first and last read.

    Names are aggregated first; the rule test is guarded by the row count so that it stays above the
    aggregation and runs once per distinct name.
    """
    per_name = jmx.groupBy("raw_name").agg(
        F.count(F.lit(1)).alias("rows"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    unmatched = F.when(F.col("rows") > 0, ~matches_any(F.col("raw_name"), rules))
    return per_name.where(unmatched)
