"""The layered tables of one data set, each stored once and then reused.

Bronze (the parsed files), entries (one row per record, laid out by
resource type) and every typed silver and gold table are written to the
work folder the first time a job needs them, the way materialized views are
refreshed.  JSON is parsed once, a typed table reads only its own partition
of entries, and later jobs read small flat tables.  Tables without a common
dependency can be built concurrently from several threads.
"""

from __future__ import annotations

import logging
import threading
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.operators.dedup import spread
from carestar.plans import gold, profile, quality, silver
from carestar.plans.entries import TYPE_FOLDER, explode_entries
from carestar.session import configure, new_work_dir
from carestar.sources.bronze import loaded_files, parse_bundles
from carestar.sources.files import read_file_rows, read_table

log = logging.getLogger(__name__)

# How each stored table is built from the others.
BUILDERS: dict[str, Callable[["Warehouse"], DataFrame]] = {
    "silver_practitioner": lambda w: silver.silver_practitioner(w.entries),
    "silver_organization": lambda w: silver.silver_organization(w.entries),
    "silver_location": lambda w: silver.silver_location(w.entries),
    "silver_patient": lambda w: silver.silver_patient(w.entries),
    "silver_encounter": lambda w: silver.silver_encounter(w.entries, w.practitioner, w.organization, w.location),
    "silver_condition": lambda w: silver.silver_condition(w.entries),
    "silver_procedure": lambda w: silver.silver_procedure(w.entries),
    "silver_immunization": lambda w: silver.silver_immunization(w.entries),
    "silver_medication_request": lambda w: silver.silver_medication_request(w.entries),
    "silver_observation": lambda w: silver.silver_observation(w.entries),
    "silver_observation_component": lambda w: silver.silver_observation_component(w.entries),
    "silver_claim": lambda w: silver.silver_claim(w.entries),
    "gold_dim_patient": lambda w: gold.gold_dim_patient(w.patient),
    "gold_fact_encounter": lambda w: gold.gold_fact_encounter(w.encounter, w.claim),
    "gold_fact_condition": lambda w: gold.gold_fact_condition(w.condition),
    "gold_fact_medication": lambda w: gold.gold_fact_medication(w.medication_request),
    "gold_fact_procedure": lambda w: gold.gold_fact_procedure(w.procedure),
    "gold_fact_immunization": lambda w: gold.gold_fact_immunization(w.immunization),
    "gold_fact_vitals": lambda w: gold.gold_fact_vitals(w.observation, w.observation_component),
    "gold_fact_claim": lambda w: gold.gold_fact_claim(w.claim),
    "gold_dim_organization": lambda w: gold.gold_dim_organization(w.organization),
    "gold_pipeline_records": lambda w: gold.gold_records_per_type(w.entries),
    "gold_pipeline_loads": lambda w: gold.gold_loads_per_minute(w.bronze),
    "references": lambda w: profile.extract_references(w.entries),
    "quarantine": lambda w: quality.quarantine(w),
    "quarantine_files": lambda w: quality.quarantine_files(w.bronze),
    "reconciliation": lambda w: quality.reconciliation(w, w.table("quarantine")),
}

SILVER_TABLES = [n for n in BUILDERS if n.startswith("silver_")]
GOLD_TABLES = [n for n in BUILDERS if n.startswith("gold_")]
CHECK_TABLES = ["quarantine", "reconciliation"]

# Typed silver table of each resource type.
TYPED_TABLES = silver.TYPED_TABLES


class Warehouse:
    """All layers of the pipeline over one set of landed files.

    Give ``file_rows`` (``file_path, file_name, file_size, file_modified,
    raw_text``, every version seen) or a ``bronze`` already loaded by the
    stream.  Tables are stored under ``root``.
    """

    def __init__(self, spark: SparkSession, file_rows: DataFrame | None = None,
                 bronze: DataFrame | None = None, root: str | None = None):
        self.spark = configure(spark)
        self._file_rows = file_rows
        self.root = root or new_work_dir(spark, "warehouse")
        self._tables: dict[str, DataFrame] = {}
        self._locks: dict[str, threading.Lock] = {}
        self._guard = threading.Lock()
        if bronze is not None:
            self._tables["bronze"] = bronze

    def path(self, name: str) -> str:
        """Where a table is stored."""
        return f"{self.root}/{name}"

    def hold(self, tables: dict[str, DataFrame]) -> None:
        """Use tables that are stored elsewhere already."""
        self._tables.update(tables)

    def _lock(self, name: str) -> threading.Lock:
        with self._guard:
            return self._locks.setdefault(name, threading.Lock())

    def _stored(self, name: str, build: Callable[[], DataFrame], partition_by: str | None = None) -> DataFrame:
        with self._lock(name):
            if name not in self._tables:
                path = self.path(name)
                writer = build().write  # a new folder; nothing is replaced
                if partition_by:
                    writer = writer.partitionBy(partition_by)
                writer.parquet(path)
                self._tables[name] = self.spark.read.parquet(path)
            return self._tables[name]

    def table(self, name: str) -> DataFrame:
        """A stored table by name (``silver_patient``, ``gold_fact_claim`` ...), built on first use."""
        if name == "bronze":
            return self.bronze
        if name == "entries":
            return self.entries
        return self._stored(name, lambda: BUILDERS[name](self))

    def build(self, names: list[str], threads: int = 8) -> None:
        """Store several tables concurrently (one Spark job each); shared inputs are built once."""
        todo = [n for n in names if n not in self._tables]
        if len(todo) <= 1:
            for n in todo:
                self.table(n)
            return
        with ThreadPoolExecutor(max_workers=min(threads, len(todo))) as pool:
            for f in [pool.submit(self.table, n) for n in todo]:
                f.result()

    def typed(self, resource_type: str) -> DataFrame:
        """The typed silver table of a resource type."""
        return self.table(TYPED_TABLES[resource_type])

    # ---- bronze and entries -----------------------------------------------------
    @property
    def bronze(self) -> DataFrame:
        """One row per loaded file: raw text, parsed bundle, envelope fields, ingest time."""
        first = "bronze" not in self._tables
        df = self._stored("bronze", lambda: parse_bundles(loaded_files(spread(self._file_rows))))
        if first:
            stats = df.agg(F.count(F.lit(1)).alias("files"), F.count_if(~F.col("is_valid_bundle")).alias("bad")).first()
            log.warning("bronze: %s files, %s fail is_valid_bundle", stats["files"], stats["bad"])
        return df

    @property
    def entries(self) -> DataFrame:
        """One row per record, partitioned by resource type."""
        # Rebalance by type before writing: the planner splits the large types and
        # merges the small ones into files of the advisory size, instead of every
        # task writing one small file per type.
        return self._stored("entries", lambda: explode_entries(self.bronze).withColumn(
            TYPE_FOLDER, F.col("resource_type")).hint("rebalance", "resource_type"), partition_by=TYPE_FOLDER)

    # ---- silver -----------------------------------------------------------------
    practitioner = property(lambda self: self.table("silver_practitioner"))
    organization = property(lambda self: self.table("silver_organization"))
    location = property(lambda self: self.table("silver_location"))
    patient = property(lambda self: self.table("silver_patient"))
    encounter = property(lambda self: self.table("silver_encounter"))
    condition = property(lambda self: self.table("silver_condition"))
    procedure = property(lambda self: self.table("silver_procedure"))
    immunization = property(lambda self: self.table("silver_immunization"))
    medication_request = property(lambda self: self.table("silver_medication_request"))
    observation = property(lambda self: self.table("silver_observation"))
    observation_component = property(lambda self: self.table("silver_observation_component"))
    claim = property(lambda self: self.table("silver_claim"))

    # ---- gold -------------------------------------------------------------------
    dim_patient = property(lambda self: self.table("gold_dim_patient"))
    fact_encounter = property(lambda self: self.table("gold_fact_encounter"))
    fact_condition = property(lambda self: self.table("gold_fact_condition"))
    fact_medication = property(lambda self: self.table("gold_fact_medication"))
    fact_procedure = property(lambda self: self.table("gold_fact_procedure"))
    fact_immunization = property(lambda self: self.table("gold_fact_immunization"))
    fact_vitals = property(lambda self: self.table("gold_fact_vitals"))
    fact_claim = property(lambda self: self.table("gold_fact_claim"))
    dim_organization = property(lambda self: self.table("gold_dim_organization"))
    records_per_type = property(lambda self: self.table("gold_pipeline_records"))
    loads_per_minute = property(lambda self: self.table("gold_pipeline_loads"))
    gate_figures = property(lambda self: self.table("reconciliation"))


_OPEN: dict[tuple[str, str], Warehouse] = {}
_OPEN_GUARD = threading.Lock()


def open_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """The warehouse over the file-row tables of ``data_dir``, shared within a session.

    The tables of a ``data_dir`` are treated as one immutable snapshot for the
    life of the session (landed files are write-once); for changing inputs,
    build a :class:`Warehouse` over the new rows, or use the streaming refresh.
    """
    configure(spark)
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"))
    with _OPEN_GUARD:
        wh = _OPEN.get(key)
        if wh is None:
            wh = Warehouse(spark, file_rows=read_file_rows(spark, data_dir))
            _OPEN[key] = wh
    return wh


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """An input table of ``data_dir`` other than the file rows."""
    return read_table(spark, data_dir, name)
