"""Dataset profiling: counts, spreads, fill rates, codes, dates, links and text damage.

Every section is a DataFrame over bronze or entries; :func:`profile_dataset`
saves them as JSON sections and skips sections already saved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.functions.json import field, has_key, has_value, text_value, variant_at
from carestar.operators.joins import checked_broadcast
from carestar.operators.ranking import exact_median, top_n, top_n_per_group
from carestar.plans.entries import of_type

R = "resource"

# Readable names of the code systems the data is expected to use.
CODE_SYSTEMS = {
    "http://snomed.info/sct": "SNOMED CT (clinical terms)",
    "http://loinc.org": "LOINC (lab tests, observations)",
    "http://www.nlm.nih.gov/research/umls/rxnorm": "RxNorm (medicines)",
    "http://hl7.org/fhir/sid/cvx": "CVX (vaccines)",
}

# Where each resource type keeps its main date: single date fields, then periods.
DATE_FIELDS = ["effectiveDateTime", "recordedDate", "authoredOn", "onsetDateTime",
               "performedDateTime", "occurrenceDateTime", "issued", "date", "created"]
PERIOD_FIELDS = ["period", "billablePeriod", "performedPeriod", "effectivePeriod"]

# Kinds of link.
LOCAL_KIND = "urn:uuid (inside the bundle)"
SEARCH_KIND = "conditional (search, e.g. Practitioner?identifier=...)"

DIRECTORY_TYPES = ["Practitioner", "Organization", "Location"]


def _res() -> Column:
    return F.col(R)


# ---- files ------------------------------------------------------------------------

def profile_files(bronze: DataFrame) -> DataFrame:
    kb = F.col("file_size") / F.lit(1000.0)
    n = F.col("record_count")
    size, records = exact_median(bronze, "file_size"), exact_median(bronze, "record_count")
    return bronze.agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("file_size").cast("bigint").alias("total_bytes"),
        F.min(kb).alias("kb_min"), (F.lit(size).cast("double") / 1000).alias("kb_median"), F.max(kb).alias("kb_max"),
        F.min(n).alias("entries_min"), F.lit(records).cast("double").alias("entries_median"),
        F.max(n).alias("entries_max"), F.sum(n).cast("bigint").alias("entries_total"),
    )


def profile_bundle_types(bronze: DataFrame) -> DataFrame:
    types = bronze.groupBy("bundle_type").agg(F.count(F.lit(1)).alias("files")).select(
        F.lit("type").alias("kind"), "bundle_type", F.lit(None).cast("string").alias("name"), "files")
    non_patient = bronze.where(F.regexp_count("file_name", F.lit("_")) < 2).select(
        F.lit("non_patient_file").alias("kind"), "bundle_type", F.col("file_name").alias("name"),
        F.lit(1).cast("bigint").alias("files"))
    return types.unionByName(non_patient)


# U+FFFD, left where bytes could not be decoded.
REPLACEMENT_CHAR = "\\x{FFFD}"
# UTF-8 read twice: U+00C3 followed by a character in U+0080..U+00BF (as in "Ã©").
DOUBLE_ENCODED = "\\x{C3}[\\x{80}-\\x{BF}]"


def profile_text_damage(bronze: DataFrame) -> DataFrame:
    text = F.col("raw_text")
    return bronze.agg(
        F.sum(F.regexp_count(text, F.lit(REPLACEMENT_CHAR))).cast("bigint").alias("replacement_chars"),
        F.sum(F.regexp_count(text, F.lit(DOUBLE_ENCODED))).cast("bigint").alias("double_encoded"),
    )


# ---- records ------------------------------------------------------------------------

def profile_resources(entries: DataFrame) -> DataFrame:
    per_file = entries.groupBy("resource_type", "file_name").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("resource_type").agg(
        F.sum("n").cast("bigint").alias("total"),
        F.count(F.lit(1)).alias("files_with"),
        F.min("n").alias("per_file_min"),
        F.median("n").cast("double").alias("per_file_median"),
        F.max("n").alias("per_file_max"),
    )


def profile_field_fill(entries: DataFrame) -> DataFrame:
    """Share of records of each type with each top-level field filled (not null, "", [] or {})."""
    typed = entries.where(F.col("resource_type").isNotNull())
    totals = typed.groupBy("resource_type").agg(F.count(F.lit(1)).alias("_records"))
    fields = typed.select("resource_type", F.explode(field(_res(), "$", "map<string,variant>")).alias("field", "v"))
    filled = fields.where(~F.to_json(F.col("v")).isin("null", '""', "[]", "{}"))
    counts = filled.groupBy("resource_type", "field").agg(F.count(F.lit(1)).alias("filled"))
    # Tenths of a per cent in whole numbers, so that a half is exactly a half.
    tenths = F.expr("(1000 * filled) div _records")
    rest = 2 * (1000 * F.col("filled") - tenths * F.col("_records"))
    up = (rest > F.col("_records")) | ((rest == F.col("_records")) & (tenths % 2 == 1))
    pct = (tenths + up.cast("int")) / F.lit(10.0)
    return counts.join(totals, "resource_type").select("resource_type", "field", "filled", pct.alias("fill_pct"))


CODING = "array<struct<system: string, code: string, display: string>>"


def codings(entries: DataFrame) -> DataFrame:
    """Every coding of ``code``, ``vaccineCode`` and ``medicationCodeableConcept``."""
    def arr(path):
        return F.coalesce(field(_res(), path, CODING), F.array().cast(CODING))

    all_codings = F.concat(arr("$.code.coding"), arr("$.vaccineCode.coding"),
                           arr("$.medicationCodeableConcept.coding"))
    return entries.select("resource_type", F.explode(all_codings).alias("c")).select(
        "resource_type", F.col("c.system").alias("system"), F.col("c.code").alias("code"),
        F.col("c.display").alias("display"))


def profile_code_systems(entries: DataFrame) -> DataFrame:
    names = F.create_map(*[F.lit(x) for kv in CODE_SYSTEMS.items() for x in kv])
    counts = codings(entries).groupBy("resource_type", "system").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("resource_type", "system", names[F.col("system")].alias("system_name"), "n")


def profile_top_codes(entries: DataFrame, k: int = 10) -> DataFrame:
    counts = codings(entries).groupBy("resource_type", "system", "code", "display").agg(
        F.count(F.lit(1)).alias("n"))
    order = [F.desc("n"), F.asc_nulls_first("system"), F.asc_nulls_first("code"), F.asc_nulls_first("display")]
    ranked = top_n_per_group(counts, ["resource_type"], order, k)
    return ranked.select("resource_type", F.col("rank").cast("int"), "system", "code", "display", "n")


def _ranked(counts: DataFrame, measure: str, label: str, k: int) -> DataFrame:
    kept = top_n(counts, measure, [label], k)
    return top_n_per_group(kept, [], [F.desc(measure), F.asc_nulls_first(label)], k).select(
        F.col("rank").cast("int"), label, measure)


def profile_top_units(entries: DataFrame, k: int = 15) -> DataFrame:
    obs = of_type(entries, "Observation").where(has_key(_res(), "$.valueQuantity"))
    counts = obs.groupBy(field(_res(), "$.valueQuantity.unit").alias("unit")).agg(F.count(F.lit(1)).alias("n"))
    return _ranked(counts, "n", "unit", k)


def profile_top_cities(entries: DataFrame, k: int = 5) -> DataFrame:
    pats = of_type(entries, "Patient")
    counts = pats.groupBy(field(_res(), "$.address[0].city").alias("city")).agg(
        F.count(F.lit(1)).alias("patients"))
    return _ranked(counts, "patients", "city", k)


def profile_value_types(bronze: DataFrame) -> DataFrame:
    """Observations by the first ``value*`` key in document order, else ``component``, else ``none``.

    Key order is not kept by the variant encoding, so this reads each parsed
    file's records as JSON text, whose keys keep their written order.
    """
    doc = F.from_json(F.col("raw_text"), "struct<entry: array<struct<resource: string>>>")
    res = (bronze.where("is_json")
           .select(F.explode(doc["entry"]).alias("e")).select(F.col("e.resource").alias("r"))
           .where(F.get_json_object("r", "$.resourceType") == F.lit("Observation")))
    keys = F.json_object_keys("r")
    first_value = F.get(F.filter(keys, lambda k: k.startswith("value")), 0)
    kind = F.coalesce(first_value, F.when(F.array_contains(keys, "component"), F.lit("component")),
                      F.lit("none"))
    return res.groupBy(kind.alias("value_type")).agg(F.count(F.lit(1)).alias("n"))


def main_date(res: Column) -> Column:
    """First 10 characters of the first string date field, else of the first non-empty period start."""
    first_text = None
    for name in DATE_FIELDS:
        v = text_value(res, f"$.{name}")
        first_text = v if first_text is None else F.coalesce(first_text, v)
    period = None
    for name in PERIOD_FIELDS:
        start = text_value(res, f"$.{name}.start")
        start = F.when(start != F.lit(""), start)
        period = start if period is None else F.coalesce(period, start)
    return F.substring(F.coalesce(first_text, period), 1, 10)


def profile_date_ranges(entries: DataFrame) -> DataFrame:
    dated = entries.select("resource_type", main_date(_res()).alias("d")).where(
        F.col("d").isNotNull() & (F.col("d") != F.lit("")))
    return dated.groupBy("resource_type").agg(F.min("d").alias("min_date"), F.max("d").alias("max_date"),
                                             F.count(F.lit(1)).alias("with_date"))


def profile_patients(entries: DataFrame) -> DataFrame:
    pats = of_type(entries, "Patient")
    birth = field(_res(), "$.birthDate")
    birth = F.when(birth != F.lit(""), birth)
    deceased = has_key(_res(), "$.deceasedDateTime") | F.coalesce(
        field(_res(), "$.deceasedBoolean", "boolean") & (F.schema_of_variant(variant_at(_res(), "$.deceasedBoolean")) == "BOOLEAN"),
        F.lit(False))
    return pats.agg(
        F.count(F.lit(1)).alias("patients"),
        F.min(birth).alias("birth_min"), F.max(birth).alias("birth_max"),
        F.count_if(deceased).alias("deceased"),
        F.countDistinct(field(_res(), "$.address[0].city")).alias("cities_distinct"),
        F.countDistinct(field(_res(), "$.address[0].state")).alias("states_distinct"),
    )


def profile_demographics(entries: DataFrame) -> DataFrame:
    pats = of_type(entries, "Patient")
    birth = field(_res(), "$.birthDate")
    return pats.groupBy(
        field(_res(), "$.gender").alias("gender"),
        field(_res(), "$.address[0].state").alias("state"),
        has_value(_res(), "$.deceasedDateTime").alias("deceased"),
    ).agg(F.count(F.lit(1)).alias("patients"), F.min(birth).alias("born_first"), F.max(birth).alias("born_last"))


def profile_encounter_span(entries: DataFrame) -> DataFrame:
    start = field(_res(), "$.period.start")
    return of_type(entries, "Encounter").agg(F.min(start).alias("first_visit"), F.max(start).alias("last_visit"),
                                             F.count(F.lit(1)).alias("encounters"))


# ---- links ------------------------------------------------------------------------------

# A JSON string member named exactly "reference" in compact JSON text; group 1 is
# the raw (still escaped) string content.  The groups are possessive: a long link needs no stack.
REFERENCE_PATTERN = r'"reference":"((?:[^"\\]++|\\.)*+)"'


def extract_references(entries: DataFrame) -> DataFrame:
    """Every string under a ``reference`` key at any depth, one row per occurrence.

    The record is serialised to compact JSON once and scanned with one regular
    expression; keys inside string values are escaped, so they never match.
    """
    raw = F.regexp_extract_all(F.to_json(_res()), F.lit(REFERENCE_PATTERN), 1)
    found = entries.select("file_name", "resource_type", F.explode(raw).alias("raw"))
    decoded = F.when(F.col("raw").contains("\\"),
                     F.get(F.from_json(F.concat(F.lit('["'), F.col("raw"), F.lit('"]')), "array<string>"), 0)
                     ).otherwise(F.col("raw"))
    return found.select("file_name", "resource_type", decoded.alias("reference"))


def reference_kind(ref: Column) -> Column:
    return (F.when(ref.startswith("urn:uuid:"), F.lit(LOCAL_KIND))
            .when(ref.contains("?"), F.lit(SEARCH_KIND))
            .otherwise(F.concat(F.lit("other: "), F.split_part(ref, F.lit("/"), F.lit(1)))))


def profile_reference_kinds(refs: DataFrame) -> DataFrame:
    return refs.groupBy(reference_kind(F.col("reference")).alias("kind")).agg(F.count(F.lit(1)).alias("n"))


def directory_targets(entries: DataFrame) -> DataFrame:
    """Distinct ``Type?identifier=system|value`` strings of every directory identifier."""
    ident = "array<struct<system: string, value: string>>"
    recs = entries.where(F.col("resource_type").isin(DIRECTORY_TYPES))
    ids = recs.select("resource_type", F.explode(field(_res(), "$.identifier", ident)).alias("i"))
    return (ids.where(F.col("i.system").isNotNull() & F.col("i.value").isNotNull())
            .select(F.concat("resource_type", F.lit("?identifier="), F.col("i.system"), F.lit("|"),
                             F.col("i.value")).alias("target")).distinct())


def link_coverage(entries: DataFrame, refs: DataFrame) -> DataFrame:
    prefixes = [f"{t}?identifier=" for t in DIRECTORY_TYPES]
    cond = None
    for p in prefixes:
        c = F.col("reference").startswith(p)
        cond = c if cond is None else cond | c
    links = refs.where(cond).select("reference")
    targets = checked_broadcast(directory_targets(entries).withColumn("_found", F.lit(True)))
    matched = links.join(targets, links["reference"] == targets["target"], "left")
    return (matched.groupBy(F.split_part("reference", F.lit("?"), F.lit(1)).alias("target_type"))
            .agg(F.count(F.lit(1)).alias("links"), F.count_if(F.col("_found").isNotNull()).alias("found"),
                 F.countDistinct("reference").alias("distinct_targets_asked"))
            .select("target_type", "links", "found", (F.col("links") - F.col("found")).alias("not_found"),
                    "distinct_targets_asked"))


def broken_local_links(entries: DataFrame, refs: DataFrame) -> DataFrame:
    local = refs.where(F.col("reference").startswith("urn:uuid:"))
    urls = entries.select(F.col("file_name").alias("_f"), F.col("full_url").alias("_u")).where(
        F.col("_u").isNotNull()).distinct()
    broken = local.join(urls, (local["file_name"] == urls["_f"]) & (local["reference"] == urls["_u"]), "left_anti")
    return broken.groupBy("resource_type").agg(F.count(F.lit(1)).alias("broken"))
