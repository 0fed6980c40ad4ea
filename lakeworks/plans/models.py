"""Simple statistical models learned with aggregates over the lake.

* Gender from first names, learned from the civil register: how often a name
  is a woman's, and how often names with its ending are. A rare name
  takes after shorter and shorter endings. Fills missing or non-standard values.
* Host CPU and memory profiles: per-host mean and spread of each sample's
  mean CPU and log memory over past days; later samples far outside their
  host's profile are flagged.

Both are grouped aggregates (partial aggregation handles a hot name or host)
joined back to the rows they score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.functions.text import WHITESPACE_CLASS, strip_ws
from lakeworks.plans.citizen_records import citizen_records
from lakeworks.plans.processes import MIB, cpu_mean, unique_samples
from lakeworks.session import stored
from lakeworks.sources.tables import read_table

STANDARD_GENDERS = ("Female", "Male")
# Spellings that only differ from the standard values in case or length.
GENDER_SPELLINGS = {"female": "Female", "f": "Female", "male": "Male", "m": "Male"}


def first_name(name: F.Column) -> F.Column:
    """Lower-cased first name: after the comma of 'Last, First', else the first word."""
    cleaned = F.lower(strip_ws(name))
    given = F.when(cleaned.contains(","), strip_ws(F.substring_index(cleaned, ",", -1))).otherwise(cleaned)
    return F.nullif(F.get(F.split(given, f"{WHITESPACE_CLASS}+"), 0), F.lit(""))


def standard_gender(gender: F.Column) -> F.Column:
    """'Female' or 'Male' in any spelling of these; NULL for everything else."""
    mapping = F.create_map(*[F.lit(x) for kv in GENDER_SPELLINGS.items() for x in kv])
    return mapping[F.lower(strip_ws(gender))]


def name_parts(name: F.Column, longest: int = 5) -> F.Column:
    """A name's endings from none at all to ``longest`` letters, then the whole name."""
    endings = F.transform(F.sequence(F.lit(0), F.lit(longest)), lambda n: F.when(n < F.char_length(name), F.concat(F.lit("-"), F.right(name, n))))
    return F.concat(F.array_compact(endings), F.array(name))


def train_gender_model(persons: DataFrame) -> DataFrame:
    """(part, females, persons): how many bear a first name or an ending, and how many of them are women.

    ``persons`` has name and gender. Names are counted first, so endings are added up over distinct names.
    """
    known = persons.select(first_name(F.col("name")).alias("first_name"), standard_gender(F.col("gender")).alias("gender")).dropna()
    names = known.groupBy("first_name").agg(F.count_if(F.col("gender") == "Female").alias("females"), F.count(F.lit(1)).alias("persons"))
    return names.select(F.explode(name_parts(F.col("first_name"))).alias("part"), "females", "persons").groupBy("part").agg(
        F.sum("females").alias("females"), F.sum("persons").alias("persons"))


def score_names(names: DataFrame, model: DataFrame, trust: float = 2.0) -> DataFrame:
    """(first_name, p_female, known) of each distinct name; ``known`` tells whether the model has met the name itself.

    Each longer ending corrects the chance that the shorter one gives, which weighs as much as ``trust`` persons.
    """
    parts = names.select("first_name").dropna().distinct().select("first_name", F.posexplode(name_parts(F.col("first_name"))).alias("length", "part"))
    found = parts.join(model, "part").groupBy("first_name").agg(
        F.sort_array(F.collect_list(F.struct("length", "females", "persons"))).alias("seen"), F.bool_or(F.col("part") == F.col("first_name")).alias("known"))
    chance = F.aggregate("seen", F.lit(0.5), lambda p, x: (x["females"] + trust * p) / (x["persons"] + trust))
    return found.select("first_name", chance.alias("p_female"), "known")


def fill_gender(records: DataFrame, scores: DataFrame) -> DataFrame:
    """Records with ``gender_filled`` and how it was obtained.

    Standard values are kept; case variants and one-letter forms are normalized; other values (NULL, 'Other', ...) are
    predicted from the first name, or from its ending when the name was never seen. Without a name the value stays NULL.
    """
    spelled = standard_gender(F.col("gender"))
    scored = records.withColumn("first_name", first_name(F.col("name"))).join(scores, "first_name", "left")
    source = (F.when(F.col("gender").isin(*STANDARD_GENDERS), "given").when(spelled.isNotNull(), "normalized")
              .when(F.col("known"), "name").when(F.col("p_female").isNotNull(), "ending").otherwise("unknown"))
    predicted = F.when(F.col("p_female") >= 0.5, "Female").when(F.col("p_female") < 0.5, "Male")
    return scored.select("file_name", "line_no", "id", "name", "first_name", "gender",
                         F.coalesce(spelled, predicted).alias("gender_filled"), source.alias("source"), "p_female")


def gender_from_name_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data line with its gender filled in where it is missing or non-standard, as names in the civil register tell."""
    records = citizen_records(read_table(spark, tables_dir, "citizen_lines"))
    persons = read_table(spark, tables_dir, "civil_register").withColumnRenamed("full_name", "name")
    scores = score_names(records.select(first_name(F.col("name")).alias("first_name")), stored(train_gender_model(persons), "gender-model"))
    return fill_gender(records, stored(scores, "name-scores"))  # stored, so Spark knows whether they fit in every task


def gender_model_accuracy(persons: DataFrame, key: str, parts: int = 5) -> DataFrame:
    """Accuracy on a fifth of the persons, chosen by ``key``, after learning from the rest.

    One row for each ``seen``: how many learned persons bear the name, from 0 to 3 and more. ``majority`` is what the more frequent gender
    alone would get.
    """
    held = F.pmod(F.xxhash64(key), F.lit(parts)) == 0
    model = train_gender_model(persons.where(~held))
    tested = persons.where(held).select(first_name(F.col("name")).alias("first_name"), standard_gender(F.col("gender")).alias("gender")).dropna()
    scored = tested.join(score_names(tested, model), "first_name").join(model.select(F.col("part").alias("first_name"), "persons"), "first_name", "left")
    female, guess = F.col("gender") == "Female", F.col("p_female") >= 0.5
    share = F.avg(female.cast("double"))
    return scored.groupBy(F.least(F.coalesce("persons", F.lit(0)), F.lit(3)).alias("seen")).agg(
        F.count(F.lit(1)).alias("persons"), F.avg((guess == female).cast("double")).alias("accuracy"), F.greatest(share, 1 - share).alias("majority"))


# ----------------------------------------------------------------- CPU model

def sample_features(samples: DataFrame) -> DataFrame:
    """Distinct samples with mean CPU and log memory."""
    return unique_samples(samples).select(
        "sample_id", "host", "pid", "name", "sampled_at", cpu_mean(F.col("cpu_per_core")).alias("cpu_mean"),
        (F.col("rss_bytes") / F.lit(MIB)).alias("rss_mib"), F.log1p(F.col("rss_bytes")).alias("log_rss"))


def host_profiles(features: DataFrame) -> DataFrame:
    """Per host and day: mean and standard deviation of CPU and log memory over all earlier days.

    Days are summed first, so the running sums see one row per host and day. The first day of a host has no profile.
    """
    daily = features.groupBy("host", F.to_date("sampled_at").alias("day")).agg(*(
        f(F.col(c)).alias(f"{c}_{name}") for c in ("cpu_mean", "log_rss")
        for name, f in (("n", F.count), ("sum", F.sum), ("squares", lambda x: F.sum(x * x)))))
    earlier = Window.partitionBy("host").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    stats = []
    for column, short in (("cpu_mean", "cpu"), ("log_rss", "rss")):
        n, total, squares = (F.sum(f"{column}_{name}").over(earlier) for name in ("n", "sum", "squares"))
        variance = F.greatest(squares - total * total / n, F.lit(0.0)) / F.nullif(n - 1, F.lit(0))
        stats += [(total / F.nullif(n, F.lit(0))).alias(f"{short}_avg"), F.sqrt(variance).alias(f"{short}_sd")]
    return daily.select("host", "day", *stats)


def score_samples(features: DataFrame, profiles: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Every sample with z-scores against its host's earlier days and an anomaly flag."""
    scored = features.withColumn("day", F.to_date("sampled_at")).join(profiles, ["host", "day"], "left")
    cpu_z = (F.col("cpu_mean") - F.col("cpu_avg")) / F.nullif(F.col("cpu_sd"), F.lit(0.0))
    rss_z = (F.col("log_rss") - F.col("rss_avg")) / F.nullif(F.col("rss_sd"), F.lit(0.0))
    cpu_hit = F.coalesce(F.abs(cpu_z) > threshold, F.lit(False))
    rss_hit = F.coalesce(F.abs(rss_z) > threshold, F.lit(False))
    reason = F.concat_ws("+", F.when(cpu_hit, F.lit("cpu")), F.when(rss_hit, F.lit("memory")))
    return scored.select("sample_id", "host", "pid", "name", "sampled_at", "cpu_mean", "rss_mib",
                         cpu_z.alias("cpu_z"), rss_z.alias("rss_z"), (cpu_hit | rss_hit).alias("anomalous"),
                         F.nullif(reason, F.lit("")).alias("reason"))


def cpu_anomaly_model(spark: SparkSession, tables_dir: str, threshold: float = 3.0) -> DataFrame:
    """Every process sample, scored against the profile of its host's earlier days."""
    features = sample_features(read_table(spark, tables_dir, "proc_samples"))
    return score_samples(features, stored(host_profiles(features), "host-profiles"), threshold)
