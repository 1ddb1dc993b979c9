"""Keep the derived tables up to date load by load, touching only what a load changes.

Each load writes a folder of its own with what it adds to every table.  Most tables
only grow: a new record gives new rows and leaves the others alone.  In four tables a
load can also change rows of earlier loads:

* ``silver_encounter``, when a directory file brings a record that earlier visits link;
* ``gold_fact_encounter``, then too, and when a claim for an earlier visit arrives;
* ``quarantine``, when a missing visit, patient or directory record arrives;
* ``gold_pipeline_records``, a row for each type.

Rows of these tables belong to units, such as one visit.  A load that changes a unit
writes all of its rows anew and notes the unit, and readers take the newest rows of
each unit.  Nothing is deleted, so every earlier state stays readable.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carestar.functions.links import link_key
from carestar.operators.lineage import cut
from carestar.operators.rules import union_all
from carestar.plans import gold, quality, silver
from carestar.plans.entries import TYPE_FOLDER, of_type
from carestar.plans.refresh import add_line, read_lines
from carestar.plans.warehouse import GOLD_TABLES, SILVER_TABLES, Warehouse
from carestar.session import configure


def text_or_none(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def issue_unit() -> Column:
    """What decides about a quarantined row: its visit, or the missing record that it links; else NULL."""
    kind = F.when(F.col("field") == "location", "location/").when(F.col("field") == "requester", "practitioner/").otherwise("organization/")
    missing = F.when(F.col("rule_id") == "Q2", F.concat(F.lit("encounter/"), F.col("original_value"))).when(
        F.col("rule_id") == "Q3", F.concat(kind, link_key(F.col("original_value"))))
    return F.when(F.col("resource_type") == "Encounter", F.concat(F.lit("visit/"), text_or_none("resource_id"))).otherwise(missing)


# Tables whose earlier rows can change, and the unit that a row belongs to.
UNITS = {
    "silver_encounter": lambda: text_or_none("encounter_id"),
    "gold_fact_encounter": lambda: text_or_none("encounter_id"),
    "quarantine": issue_unit,
    "gold_pipeline_records": lambda: text_or_none("resource_type"),
}
APPENDED = [t for t in SILVER_TABLES + GOLD_TABLES if t not in UNITS and t != "gold_pipeline_loads"]
# Every table in the order of the report, and the names that differ there.
TABLES = ["entries", *SILVER_TABLES, "quarantine", *[t for t in GOLD_TABLES if t != "gold_pipeline_loads"]]
REPORTED = {"entries": "silver_entries", "gold_pipeline_records": "gold_records_per_type"}
# Columns that only the stored rows have.
HIDDEN = ("change_unit", "load")
# Columns that are read from the names of folders.
FOLDERS = (TYPE_FOLDER, "load", "attempt")
REPORT = "table_name string, rows_before bigint, rows_added bigint, rows_removed bigint, rows_after bigint"


def difference(after: DataFrame, before: DataFrame) -> tuple[int, int]:
    """Rows that only ``after`` and that only ``before`` holds, repeated ones counted each time; money to the cent."""
    def counted(df: DataFrame, n: int) -> DataFrame:
        cents = {c: F.round(c, 2) for c in df.columns if c.endswith("_usd")}
        return df.withColumns(cents).withColumn("_n", F.lit(n))

    columns = after.columns
    net = counted(after, 1).unionByName(counted(before.select(columns), -1)).groupBy(*columns).agg(F.sum("_n").alias("_n"))
    row = net.agg(F.sum(F.greatest("_n", F.lit(0))), F.sum(F.greatest(-F.col("_n"), F.lit(0)))).first()
    return row[0] or 0, row[1] or 0


class LoadWarehouse(Warehouse):
    """The tables of one load's files alone, stored as that load's part of each table."""

    def __init__(self, spark: SparkSession, bronze: DataFrame, root: str, load: int, attempt: str):
        super().__init__(spark, bronze=bronze, root=root)
        self.part = f"load={load}/attempt={attempt}"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}/{self.part}"


class LoadedTables:
    """The derived tables under ``root`` after each load."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = configure(spark), root.rstrip("/")
        done = [json.loads(line) for line in read_lines(spark, f"{self.root}/_loads")]
        self.loads: dict[int, dict] = {d["load"]: d for d in sorted(done, key=lambda d: d["load"])}
        self._prepared: dict[int, LoadWarehouse] = {}
        self._schemas: dict[str, StructType] = {}

    # ---- reading ----------------------------------------------------------------
    def _read(self, name: str, parts: list[str]) -> DataFrame:
        base, reader = f"{self.root}/{name}", self.spark.read
        if name in self._schemas:  # else Spark starts a job to find it in the files
            reader = reader.schema(self._schemas[name])
        rows = reader.option("basePath", base).parquet(*[f"{base}/{p}" for p in parts])
        self._schemas.setdefault(name, StructType([f for f in rows.schema if f.name not in FOLDERS]))
        return rows.drop("attempt")

    def _current(self, name: str, parts: list[str]) -> DataFrame:
        """The rows of a table that hold after the loads with these parts."""
        rows = self._read(name, parts)
        if name not in UNITS:
            return rows
        changed = self._read(f"{name}_units", parts).groupBy("change_unit").agg(F.max("load").alias("since"))
        return rows.join(changed, (rows["change_unit"] == changed["change_unit"]) & (rows["load"] < changed["since"]), "left_anti")

    def rows(self, name: str, load: int | None = None) -> DataFrame:
        """A table as it was after ``load``, by default the last one."""
        parts = [d["part"] for n, d in self.loads.items() if load is None or n <= load]
        if not parts:
            raise FileNotFoundError(f"no loads under {self.root}")
        return self._current(name, parts).drop(*HIDDEN)

    def published_load(self) -> int | None:
        """The last load after which all checks passed."""
        return max((n for n, d in self.loads.items() if d["published"]), default=None)

    def published(self, name: str) -> DataFrame:
        """A table of the published version; all tables change together."""
        load = self.published_load()
        if load is None:
            raise FileNotFoundError(f"nothing published under {self.root}")
        return self.rows(name, load)

    # ---- applying a load ----------------------------------------------------------
    def prepare(self, load: int, bronze: DataFrame) -> None:
        """Store what the files of a load give by themselves.

        This reads no earlier load, so it can run in another thread while those are
        applied.  :meth:`apply` does it for loads that were not prepared.
        """
        if load not in self.loads and load not in self._prepared:
            new = LoadWarehouse(self.spark, bronze, self.root, load, f"a{uuid.uuid4().hex}")
            new.entries
            new.build(APPENDED)
            self._prepared[load] = new

    def apply(self, load: int, bronze: DataFrame, all_bronze: DataFrame) -> DataFrame:
        """Bring every table up to date with the files of one more load.

        ``bronze`` has the parsed files of this load only; of ``all_bronze`` just the
        envelope columns are read, for the checks.  Loads come in ascending order, and
        one that was finished is not applied again.  Returns what each table gained and lost.
        """
        if load not in self.loads:
            if self.loads and load < max(self.loads):
                raise ValueError(f"load {load} comes after load {max(self.loads)}")
            self.prepare(load, bronze)
            step = Step(self, self._prepared.pop(load), load)
            step.write_tables()
            with ThreadPoolExecutor(max_workers=1) as pool:
                passed = pool.submit(step.passes, all_bronze)
                done = {"load": load, "part": step.new.part, "tables": step.report(), "published": passed.result()}
            add_line(self.spark, f"{self.root}/_loads", json.dumps(done))
            self.loads[load] = done
        rows = [(REPORTED.get(t, t), *counts) for t, counts in self.loads[load]["tables"].items()]
        return self.spark.createDataFrame(rows, REPORT)


class Step:
    """One load on top of the earlier ones."""

    def __init__(self, tables: LoadedTables, new: LoadWarehouse, load: int):
        self.tables, self.new, self.load = tables, new, load
        self.earlier = [d["part"] for d in tables.loads.values()]
        self.no_units = new.spark.createDataFrame([], "change_unit string")

    def before(self, name: str) -> DataFrame:
        return self.tables._current(name, self.earlier)

    def after(self, name: str) -> DataFrame:
        return self.tables._current(name, [*self.earlier, self.new.part])

    def written(self, name: str) -> DataFrame:
        return self.tables._read(name, [self.new.part])

    def write(self, name: str, rows: DataFrame, changed: DataFrame) -> None:
        """Store this load's rows of a table, and the units whose earlier rows they replace."""
        rows.withColumn("change_unit", UNITS[name]()).write.parquet(self.new.path(name))
        changed.select("change_unit").distinct().coalesce(1).write.parquet(self.new.path(f"{name}_units"))

    def write_tables(self) -> None:
        """Write the tables in which this load can change earlier rows."""
        with ThreadPoolExecutor(max_workers=3) as pool:  # small jobs that do not read each other's tables
            writes = [pool.submit(self.write_records_per_type)]
            late = self.visits_of_late_directory()
            self.write_visits(late)
            writes += [pool.submit(self.write_visit_facts, late), pool.submit(self.write_quarantine, late)]
            for write in writes:
                write.result()

    def report(self) -> dict[str, list[int]]:
        """The rows of every table before, added, removed and after."""
        last = self.tables.loads[max(self.tables.loads)]["tables"] if self.earlier else {}
        had = [last.get(name, [0])[-1] for name in TABLES]
        with ThreadPoolExecutor(max_workers=8) as pool:  # one small job for each table
            changes = list(pool.map(self.changes, TABLES))
        return {name: [n, added, removed, n + added - removed] for name, n, (added, removed) in zip(TABLES, had, changes)}

    def changes(self, name: str) -> tuple[int, int]:
        if name not in UNITS or not self.earlier:
            return self.written(name).count(), 0
        replaced = self.before(name).join(self.written(f"{name}_units"), "change_unit", "left_semi")
        return difference(self.written(name).drop(*HIDDEN), replaced.drop(*HIDDEN))

    def visits_of_late_directory(self) -> DataFrame:
        """Earlier visits that link a directory record of this load."""
        if not self.earlier:
            return self.no_units
        visits, found = self.before("silver_encounter"), []
        for link, keys in (("practitioner_link", self.new.practitioner.select(F.col("npi").alias("key"))),
                           ("organization_link", self.new.organization.select(F.col("link_key").alias("key"))),
                           ("location_link", silver.location_keys(self.new.location).select("key"))):
            found.append(visits.join(keys, link_key(visits[link]) == keys["key"], "left_semi").select("change_unit"))
        return cut(union_all(found).distinct())

    def write_visits(self, late: DataFrame) -> None:
        records = of_type(self.new.entries, "Encounter")
        if self.earlier and not late.isEmpty():
            earlier = of_type(self.before("entries"), "Encounter")
            again = earlier.join(late, F.coalesce(earlier["resource_id"], F.lit("")) == late["change_unit"], "left_semi")
            records = records.unionByName(again.select(records.columns))
        directory = [self.after(t) for t in ("silver_practitioner", "silver_organization", "silver_location")]
        self.write("silver_encounter", silver.silver_encounter(records, *directory), late)

    def earlier_visits(self, units: DataFrame) -> DataFrame:
        """What still holds of the visits written by earlier loads, for some units."""
        visits = self.after("silver_encounter")
        return visits.where(F.col("load") < self.load).join(units, "change_unit", "left_semi")

    def write_visit_facts(self, late: DataFrame) -> None:
        visits, changed = self.written("silver_encounter"), late
        if self.earlier:
            claimed = self.new.claim.where("claim_type = 'institutional' and encounter_id is not null")
            billed = cut(self.earlier_visits(claimed.select(F.col("encounter_id").alias("change_unit"))))
            visits, changed = visits.unionByName(billed), late.unionByName(billed.select("change_unit"))
        claims = self.after("silver_claim").join(visits.select("encounter_id"), "encounter_id", "left_semi")
        self.write("gold_fact_encounter", gold.gold_fact_encounter(visits, claims), changed)

    def write_quarantine(self, late: DataFrame) -> None:
        """Judge the new records again with whatever earlier ones this load's records can have mended."""
        visits, mended = self.written("silver_encounter"), self.no_units
        if self.earlier:
            issues = self.before("quarantine").where("change_unit is not null")
            strangers = issues.where("rule_id = 'Q2' and field = 'patient'").join(
                self.new.patient.select(F.col("patient_id").alias("original_value")), "original_value", "left_semi")
            arrived = [late.select(F.concat(F.lit("visit/"), "change_unit").alias("change_unit")), strangers.select("change_unit")]
            for kind, rows, key in (("encounter", visits, "encounter_id"), ("practitioner", self.new.practitioner, "npi"),
                                    ("organization", self.new.organization, "link_key"),
                                    ("location", self.new.location, "link_key"), ("location", self.new.location, "location_id")):
                arrived.append(rows.select(F.concat(F.lit(f"{kind}/"), key).alias("change_unit")))
            mended = cut(issues.join(union_all(arrived), "change_unit", "left_semi").select("change_unit").unionByName(arrived[0]).distinct())
            again = mended.where("change_unit like 'visit/%'").select(F.expr("substr(change_unit, 7)").alias("change_unit"))
            visits = visits.unionByName(self.earlier_visits(again))
        new = self.new
        records = SimpleNamespace(encounter=visits, patient=new.patient, condition=new.condition, procedure=new.procedure,
                                  immunization=new.immunization, medication_request=new.medication_request,
                                  observation=new.observation, claim=new.claim)
        known = SimpleNamespace(**{t: self.after(f"silver_{t}") for t in ("encounter", "patient", "practitioner", "organization", "location")})
        self.write("quarantine", quality.issues(records, known), mended)

    def write_records_per_type(self) -> None:
        """Add the new records to each type, and the files that held none of it before."""
        pairs = self.new.entries.groupBy("resource_type", "file_name").agg(F.count(F.lit(1)).alias("records"))
        pairs = cut(pairs.withColumn("change_unit", text_or_none("resource_type")))
        added = pairs.select("resource_type", "records", F.lit(1).alias("files"))
        if self.earlier:
            seen = self.before("entries").join(pairs.select("file_name").distinct(), "file_name", "left_semi").select(
                "resource_type", "file_name").distinct().select("resource_type", F.lit(0).alias("records"), F.lit(-1).alias("files"), "file_name")
            both = pairs["resource_type"].eqNullSafe(seen["resource_type"]) & pairs["file_name"].eqNullSafe(seen["file_name"])
            added = added.unionByName(seen.join(pairs, both, "left_semi").drop("file_name")).unionByName(
                self.before("gold_pipeline_records").join(pairs, "change_unit", "left_semi").select("resource_type", "records", "files"))
        total = added.groupBy("resource_type").agg(F.sum("records").alias("records"), F.sum("files").alias("files"))
        self.write("gold_pipeline_records", total, pairs)

    def passes(self, all_bronze: DataFrame) -> bool:
        """Whether the tables as they are now pass the fail rules and the gate; the counts are stored beside them."""
        tables = {t: self.after(t) for t in ["entries", *SILVER_TABLES, "quarantine"]}
        checks = LoadWarehouse(self.new.spark, all_bronze, self.tables.root, self.load, self.new.part.partition("attempt=")[2])
        checks.hold(tables)
        with ThreadPoolExecutor(max_workers=2) as pool:
            failed = pool.submit(lambda: quality.fail_rules(checks).where("not passed").limit(1).count())
            warned = pool.submit(lambda: quality.warn_rules(checks).write.parquet(checks.path("warn_rule_counts")))
            gate = quality.publication_gate(checks.table("reconciliation")).where("not passed").limit(1).count()
            warned.result()
            return gate == 0 and not failed.result()
