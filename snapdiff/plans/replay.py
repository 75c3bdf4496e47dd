"""Apply a sequence of job steps as one set-based Spark computation.

A *step* is one thing a job does to one source, in order: import a batch of dump
files (diffed against the state), reload a source from its files (tabula rasa),
or apply one delete list.  Steps are numbered ``g = 1, 2, ...`` across all jobs;
step ``0`` is the initial state.

Instead of rewriting every state after every step, all steps are evaluated at
once.  Each source key gets one *event* per step that mentions it (its last line
in an imported batch, a delete-list entry, or the initial state).  Ordering a
key's events by step with window functions gives everything the sequential
semantics define:

* its state just before each step (the previous event, unless a snapshot or a
  reload of its source came in between without it, which removed it);
* the action at each step: ``new`` (absent before), ``update`` (other content
  hash) or unchanged; ``delete`` at the first snapshot that no longer holds it;
* the *version* each present event starts, valid up to the key's next event or
  the next snapshot or reload of the source without it.

Versions make the state at any step a filter (``from_g <= g < to_g``).  Taxon
versions give the lookup table through time, so every published record is
enriched against the taxonomy as it stood at its own step, and each taxonomy
step re-emits exactly the dependent records alive at that step with an
identification in a touched name group.

Stored records lie in *parts* by key.  Only parts that a step may change take part in
the events: those that hold a key of an upsert batch or a delete list, and all parts of
a source that a snapshot or reload replaces.  All other records rest: they are read where
they are needed (as taxa, or as dependents of a changed taxonomy), and are neither
shuffled by key nor written again.  The deletion ledger keeps the rows of all other ids.

Work is proportional to the batches and the states they change, whatever the
number of jobs: one parse of the lines, one shuffle by key for the events, joins
on name group for enrichment, and a handful of written tables.  A key's window holds at most
one event per step (lines are deduplicated per step by a map-side-combined
aggregate first), so a key sent in bulk never gathers its lines in one task.
"""

from __future__ import annotations

import datetime as _dt
import json
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from snapdiff.functions import json as J
from snapdiff.operators import enrich as E
from snapdiff.operators.ledger import update_ledger
from snapdiff.operators.records import load_state, tombstone_json
from snapdiff.plans import storage
from snapdiff.settings import SourceCatalog
from snapdiff.sources.lines import parse_source_lines, without_file_ends
from snapdiff.sources.tables import FeedTables

IMPORT, RELOAD, KILL, INIT = "import", "reload", "kill", "init"
STEP_SCHEMA = (
    "g int, rank int, job_id string, manifest string, source string, kind string, "
    "batch_time timestamp, first_file string"
)


@dataclass(frozen=True)
class Step:
    g: int
    rank: int
    job_id: str
    manifest: str | None
    source: str
    kind: str
    files: tuple[str, ...]
    batch_time: _dt.datetime | None

    @property
    def first_file(self) -> str | None:
        return self.files[0] if self.files else None


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and read it back with its own schema.

    The schema is also saved beside the data, so an empty result (a batch that
    failed, a step that changed nothing) still reads back with its columns.
    Documents fill most tables; Zstandard keeps them at about half of the default's size.
    """
    spark = df.sparkSession
    w = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    storage.write_json_document(spark, f"{path}_schema", {"ddl": df.schema.json()})
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    doc = storage.read_json_document(spark, f"{path}_schema")
    if doc is None:
        return spark.read.parquet(path)
    return spark.read.schema(StructType.fromJson(json.loads(doc["ddl"]))).parquet(path)


def read_tables(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The tables that several runs wrote under one name, in one scan."""
    rows = spark.read.schema(read_table(spark, paths[0]).schema)
    return rows.option("recursiveFileLookup", "true").parquet(*paths)


def _array(values: list[int]) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<int>")


def _per_source(mapping: dict[str, list[int]]) -> Column:
    """A literal map ``source -> array<int>`` built from control data."""
    if not mapping:
        return F.create_map().cast("map<string, array<int>>")
    items = []
    for k, v in sorted(mapping.items()):
        items += [F.lit(k), _array(v)]
    return F.create_map(*items)


def _first_after(arr: Column, g: Column) -> Column:
    """Smallest element of a sorted ``arr`` greater than ``g`` (null if none)."""
    return F.try_element_at(F.filter(F.coalesce(arr, _array([])), lambda x: x > g), F.lit(1))


EVENT_SCHEMA = (
    "source string, key string, g int, kind string, action string, rec string, hash string, "
    "loaded_at timestamp, file_name string, n_lines long, to_g int, delete_at int, prior_rec string, since_g int, "
    "net string"
)
#: What all steps together did to a record (``net``); null where it is as it was.
ADDED, REMOVED, REPLACED = "added", "removed", "replaced"


def one_of(value: str, texts: Iterable[str]) -> Column:
    """Whether an SQL expression equals one of some texts; as one expression, however many they are."""
    quoted = ", ".join("'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'" for text in texts)
    return F.expr(f"{value} in ({quoted})") if quoted else F.lit(False)


def part_of(key: Column, digits: int) -> Column:
    """The part that a key lies in: the first hex digits of its MD5."""
    return F.substring(F.md5(key), 1, digits)


def documents(events: DataFrame) -> DataFrame:
    """``source, key, rec, from_g, to_g``: the steps between which each record held a document.

    Versions that only send the same document again count as one, so work that depends on the
    document is done once for it, however often a snapshot repeats it.
    """
    return events.where("since_g is not null and (to_g is null or to_g > since_g)").select("source", "key", "rec", F.col("since_g").alias("from_g"), "to_g")


def resting_events(states: DataFrame) -> DataFrame:
    """The events of records that no step may change: each has its initial version only."""
    known = {"g": F.lit(0), "kind": F.lit(INIT), "since_g": F.lit(0)} | {
        c: F.col(c) for c in ("source", "key", "rec", "hash", "loaded_at")
    }
    fields = [field.split() for field in EVENT_SCHEMA.split(", ")]
    return states.select(*[known.get(n, F.lit(None)).cast(dtype).alias(n) for n, dtype in fields])


@dataclass(frozen=True)
class Batches:
    """What the files of some steps hold, each line parsed once."""

    keys: DataFrame  # each batch's last line per key
    kill_lines: DataFrame  # the non-empty lines of delete lists
    arrived: set[int]  # steps with a dump file that has a line
    invalid: dict[int, str]  # steps with an invalid line
    parts: dict[int, list[str]]  # the parts whose keys a step names, unless it replaces its source


@dataclass
class ReplayResult:
    spark: SparkSession
    folder: str
    steps: list[Step]
    failed: dict[int, str]
    resting: DataFrame  # stored records that no step may change
    initial_ledger: DataFrame

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, f"{self.folder}/{name}")

    def events(self) -> DataFrame:
        return self.table("events")

    def all_events(self) -> DataFrame:
        """The events together with the initial versions of the records that no step may change."""
        return self.events().unionByName(resting_events(self.resting))

    def changes(self) -> DataFrame:
        return self.table("changes")

    def counted(self) -> DataFrame:
        """The ledger's new rows, of all ids that a step deleted or listed for deletion."""
        return self.table("ledger")

    def ledger(self) -> DataFrame:
        counted = self.counted()
        return self.initial_ledger.join(counted, "recid", "left_anti").select(counted.columns).unionByName(counted)

    def audit(self) -> DataFrame:
        """``job_id, recid, state, source, type, ts``: each record's last change per job."""
        return self.table("audit")

    def metrics(self) -> DataFrame:
        return self.table("metrics")

    def reports(self) -> DataFrame:
        return self.table("reports")

    def batch_keys(self) -> DataFrame:
        return self.table("batch_keys")

    def lookup_versions(self) -> DataFrame:
        return self.table("lookup_versions")

    def documents(self) -> DataFrame:
        """``source, key, rec, from_g, to_g``: the steps between which each record held a document."""
        return documents(self.all_events())

    def versions(self) -> DataFrame:
        """``source, key, rec, hash, loaded_at, from_g, to_g`` of every state version."""
        return self.all_events().where(F.col("kind") != KILL).where(
            F.col("to_g").isNull() | (F.col("to_g") > F.col("g"))
        ).select("source", "key", "rec", "hash", "loaded_at", F.col("g").alias("from_g"), "to_g")

    def state_at(self, g: int | None = None) -> DataFrame:
        """All sources' states after step ``g`` (default: after the last step)."""
        v = self.versions()
        if g is None:
            return v.where(F.col("to_g").isNull()).drop("from_g", "to_g")
        return v.where((F.col("from_g") <= g) & (F.col("to_g").isNull() | (F.col("to_g") > g))).drop(
            "from_g", "to_g"
        )

    def final_lookup(self) -> DataFrame:
        return self.lookup_versions().where(F.col("to_g").isNull()).select(
            "source", "name_group", "taxon_ids", "payloads"
        )

    def delta_folder(self) -> str:
        return f"{self.folder}/deltas"

    def deltas(self) -> DataFrame:
        """``job_id, index, action, doc``: every line of the written delta files."""
        schema = "value string, job_id string, index string, action string"
        lines = self.spark.read.schema(schema).text(self.delta_folder())
        return lines.select("job_id", "index", "action", F.col("value").alias("doc"))


class Replayer:
    """Evaluates steps over a feed folder's tables, writing results under ``folder``."""

    def __init__(
        self,
        tables: FeedTables,
        catalog: SourceCatalog | None = None,
        triggers: str = "complete",
        digits: int = 2,
    ):
        if triggers not in ("complete", "narrow"):
            raise ValueError(f"unknown triggers {triggers!r}")
        self.tables = tables
        self.spark = tables.spark
        self.catalog = catalog or tables.catalog
        self.triggers = triggers
        self.digits = digits
        self.order = E.lookup_order(
            self.spark, {s: st.enrich_from for s, st in self.catalog.sources.items()}
        )

    # ------------------------------------------------------------------ inputs
    def initial_states(self) -> DataFrame:
        """Every source's stored state, canonicalised and rehashed.

        A stored state holds one row per source and key, so it is read as it is,
        without a shuffle; the events window is its only shuffle.
        """
        cur = self.tables.current_records()
        canon = J.canonical_text(F.col("rec"))
        return cur.select("source", "key", canon.alias("rec"), "loaded_at").select(
            "source", "key", "rec", J.content_hash(F.col("rec")).alias("hash"), "loaded_at"
        )

    def _steps_df(self, steps: list[Step]) -> DataFrame:
        rows = [
            (s.g, s.rank, s.job_id, s.manifest, s.source, s.kind, s.batch_time, s.first_file)
            for s in steps
        ]
        return storage.control_table(self.spark, rows, STEP_SCHEMA)

    def _step_files(self, steps: list[Step], kinds: tuple[str, ...]) -> DataFrame:
        rows = [(s.g, f) for s in steps if s.kind in kinds for f in s.files]
        return storage.control_table(self.spark, rows, "g int, file_name string")

    def imported_lines(self, steps: list[Step]) -> DataFrame:
        """The lines of all dump files that ``steps`` name; the range of names lets the scan skip others."""
        names = sorted({f for s in steps if s.kind != KILL for f in s.files})
        lines = self.tables.record_lines().unionByName(self.tables.taxon_lines())
        if not names:
            return lines.where("false")
        files = storage.control_table(self.spark, [(f,) for f in names], "file_name string")
        lines = lines.where(F.col("file_name").between(names[0], names[-1]))
        return lines.join(F.broadcast(files), "file_name", "left_semi")

    @staticmethod
    def dealt_out(lines: DataFrame, batches: DataFrame) -> DataFrame:
        """``lines`` with the ``g, source`` of each batch that names their file, over all tasks.

        Parsing is the costly part, and most lines of a job may lie in one file.
        """
        return without_file_ends(lines).join(F.broadcast(batches), "file_name").repartition("file_name", "line_no")

    def replaces(self, step: Step) -> bool:
        """Whether a step removes the records of its source that its files lack."""
        return step.kind == RELOAD or step.kind == IMPORT and self.catalog[step.source].is_snapshot

    def unknown(self, steps: list[Step]) -> dict[int, str]:
        """The steps of jobs that name an unknown source: such a job fails as a whole; the others go on."""
        jobs = {(s.rank, s.manifest): s.source for s in steps if s.source not in self.catalog}
        return {s.g: f"unknown source {jobs[s.rank, s.manifest]}" for s in steps if (s.rank, s.manifest) in jobs}

    def read_batches(self, steps: list[Step], folder: str) -> Batches:
        """Parse the files of all steps in one go, and keep what they hold as tables in ``folder``."""
        unknown = self.unknown(steps)
        steps = [s for s in steps if s.g not in unknown]
        import_files = self._step_files(steps, (IMPORT, RELOAD))
        lines = self.imported_lines(steps)
        arrived = lines.select("file_name").distinct().join(import_files, "file_name").select("g").distinct()
        tagged = self.dealt_out(lines, import_files.join(self._steps_df(steps).select("g", "source"), "g"))
        id_fields = {n: st.id_field for n, st in self.catalog.sources.items()}
        parsed = parse_source_lines(tagged, id_fields)
        keys = parsed.groupBy("g", "source", "problem", "key").agg(
            F.count("*").alias("n_lines"),
            F.max(F.struct("file_name", "line_no", "rec", "hash")).alias("last"),
        ).select(
            "g", "source", "problem", "key", "n_lines",
            F.col("last.file_name").alias("file_name"), F.col("last.line_no").alias("line_no"),
            F.col("last.rec").alias("rec"), F.col("last.hash").alias("hash"),
        )
        # In the order of the steps, so that a reader of some steps skips the documents of the others.
        keys, kill_lines, arrived = storage.together(
            lambda: write_table(keys.sortWithinPartitions("g"), f"{folder}/batch_keys"),
            lambda: write_table(self.kill_lines(steps), f"{folder}/kill_lines"),
            lambda: {r["g"] for r in arrived.collect()},
        )
        invalid = keys.where(F.col("problem").isNotNull()).groupBy("g").agg(F.sum("n_lines").alias("n"), F.min("problem").alias("p"))
        named = keys.where(F.col("problem").isNull()).select("g", "source", "key").unionByName(
            kill_lines.select("g", "source", F.col("id").alias("key"))
        ).where(F.col("g").isin([s.g for s in steps if not self.replaces(s)]))
        places = F.concat_ws("/", "source", part_of(F.col("key"), self.digits)).alias("place")
        invalid, places = storage.together(invalid.collect, named.select("g", places).distinct().collect)
        parts: dict[int, list[str]] = {}
        for r in places:
            parts.setdefault(r["g"], []).append(r["place"])
        return Batches(keys, kill_lines, arrived, {r["g"]: f"{r['n']} invalid lines ({r['p']})" for r in invalid}, parts)

    # ------------------------------------------------------------------ run
    def run(
        self,
        steps: list[Step],
        folder: str,
        initial_states: DataFrame | None = None,
        initial_ledger: DataFrame | None = None,
        publish: bool = True,
        lookup: DataFrame | None = None,
        index: DataFrame | None = None,
        batches: Batches | None = None,
    ) -> ReplayResult:
        """Apply ``steps`` and write their results under ``folder``; a finished run is reused.

        ``initial_states`` may name each record's ``part``.  Without ``publish``, only the
        states and the ledger are worked out, not what the steps send to the indexes.

        ``lookup`` (``source, name_group, taxon_ids, payloads``) and ``index`` (``source, name_group,
        key``), if given, hold what follows from the initial states.  Taxa and dependents that rest
        are then found in them, and of the dependents only those to be sent again are read.

        ``batches`` holds the files' lines if they were read before, perhaps with those of other steps.
        """
        spark = self.spark
        folder = folder.rstrip("/")
        if initial_states is None:
            initial_states = self.initial_states()
        if initial_ledger is None:
            initial_ledger = self.tables.deletion_ledger()
        done = storage.read_json_document(spark, f"{folder}/_done")
        if done is not None:
            failed = {int(k): v for k, v in done["failed"].items()}
            resting = initial_states.where(~self.changing(initial_states, done["replaced"], done["parts"]))
            return ReplayResult(spark, folder, steps, failed, resting, initial_ledger)
        every, failed = steps, self.unknown(steps)
        steps = [s for s in every if s.g not in failed]
        steps_df = self._steps_df(steps)

        # 1. Every imported batch, parsed and deduplicated once (per step and key).
        if batches is None:
            batches = self.read_batches(steps, folder)
        own = [s.g for s in steps]
        batch_keys, kill_lines = (t.where(F.col("g").isin(own)) for t in (batches.keys, batches.kill_lines))
        # Absence from a dump deletes records, so a dump that isn't there must change nothing.
        for s in steps:
            if self.replaces(s) and s.g not in batches.arrived:
                failed[s.g] = "missing dump: none of its files has a line"

        # 2. Batches with an invalid line fail as a whole and change nothing.
        failed |= {g: reason for g, reason in batches.invalid.items() if g in own}
        ok = [s for s in steps if s.g not in failed]

        # 3. Events per key and step.
        replacing: dict[str, list[int]] = {}
        snapshots: list[int] = []
        for s in ok:
            if self.replaces(s):
                replacing.setdefault(s.source, []).append(s.g)
                if s.kind == IMPORT:
                    snapshots.append(s.g)
        ev_cols = ["source", "key", "g", "kind", "rec", "hash", "loaded_at", "file_name", "n_lines"]
        applied = batch_keys.where(F.col("problem").isNull() & ~F.col("g").isin(list(failed)))
        parts = sorted({place for s in ok if s.source not in replacing for place in batches.parts.get(s.g, [])})
        changing = self.changing(initial_states, list(replacing), parts)
        resting = initial_states.where(~changing)
        init = initial_states.where(changing).select(
            "source", "key", F.lit(0).alias("g"), F.lit(INIT).alias("kind"), "rec", "hash",
            "loaded_at", F.lit(None).cast("string").alias("file_name"),
            F.lit(None).cast("long").alias("n_lines"),
        )
        imported = (
            applied.join(steps_df.select("g", "kind", "batch_time"), "g")
            .select("source", "key", "g", "kind", "rec", "hash",
                    F.col("batch_time").alias("loaded_at"), "file_name", "n_lines")
        )
        killed = kill_lines.select("source", F.col("id").alias("key"), "g").distinct().select(
            "source", "key", "g", F.lit(KILL).alias("kind"), F.lit(None).cast("string").alias("rec"),
            F.lit(None).cast("string").alias("hash"), F.lit(None).cast("timestamp").alias("loaded_at"),
            F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("long").alias("n_lines"),
        )
        events = init.select(*ev_cols).unionByName(imported.select(*ev_cols)).unionByName(killed.select(*ev_cols))

        rep = _per_source(replacing)[F.col("source")]
        w = Window.partitionBy("source", "key").orderBy("g")
        present = F.col("kind") != KILL
        prev_g = F.lag("g").over(w)
        next_rep_after_prev = _first_after(rep, F.col("prev_g"))
        events = (
            events.withColumn("prev_g", prev_g)
            .withColumn("prev_present", F.lag(present).over(w))
            .withColumn("prev_hash", F.lag("hash").over(w))
            .withColumn("prev_rec", F.lag("rec").over(w))
            .withColumn("next_g", F.lead("g").over(w))
            .withColumn(
                "prior_present",
                F.coalesce(F.col("prev_present"), F.lit(False))
                & (next_rep_after_prev.isNull() | (next_rep_after_prev >= F.col("g"))),
            )
        )
        action = (
            F.when(F.col("kind") == INIT, F.lit(None))
            .when(F.col("kind") == RELOAD, F.lit("new"))
            .when(F.col("kind") == KILL, F.when(F.col("prior_present"), F.lit("removed")))
            .when(~F.col("prior_present"), F.lit("new"))
            .when(F.col("hash") != F.col("prev_hash"), F.lit("update"))
            .otherwise(F.lit("unchanged"))
        )
        events = events.withColumn("action", action)
        changed_time = F.when(
            (F.col("kind") == INIT) | F.col("action").isin("new", "update"), F.col("loaded_at")
        )
        # The last of the versions in a row with the same document names the step that brought it.
        resent = F.col("action").eqNullSafe("unchanged")
        brought = F.last(F.when(~resent, F.col("g")), ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
        resent_next = F.coalesce(F.lead(resent).over(w), F.lit(False))
        next_rep = _first_after(rep, F.col("g"))
        ends_by_replace = next_rep.isNotNull() & (F.col("next_g").isNull() | (next_rep < F.col("next_g")))
        whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        old = F.max(F.when(F.col("g") == 0, F.col("hash"))).over(whole)
        new = F.max(F.when(present & F.col("next_g").isNull() & next_rep.isNull(), F.col("hash"))).over(whole)
        events = (
            events.withColumns({
                "loaded_at": F.when(present, F.last(changed_time, ignorenulls=True).over(
                    w.rowsBetween(Window.unboundedPreceding, 0))),
                "since_g": F.when(present & ~resent_next, brought),
                "net": F.when(old.isNull() & new.isNotNull(), ADDED).when(old.isNotNull() & new.isNull(), REMOVED).when(old != new, REPLACED),
            })
            .withColumn("to_g", F.when(present, F.when(ends_by_replace, next_rep).otherwise(F.col("next_g"))))
            .withColumn(
                "delete_at",
                F.when(present & ends_by_replace & F.array_contains(_array(snapshots), next_rep), next_rep),
            )
            .withColumn("prior_rec", F.when(F.col("prior_present") & ~F.col("action").eqNullSafe("unchanged"), F.col("prev_rec")))
            .select("source", "key", "g", "kind", "action", "rec", "hash", "loaded_at", "file_name",
                    "n_lines", "to_g", "delete_at", "prior_rec", "since_g", "net")
        )
        events = write_table(events, f"{folder}/events")
        finished = {"failed": {str(k): v for k, v in failed.items()}, "replaced": list(replacing), "parts": parts}
        result = ReplayResult(spark, folder, every, failed, resting, initial_ledger)
        times = steps_df.select("g", "batch_time")
        if not publish:
            self.count_deletions(folder, initial_ledger, self.deletions(events, kill_lines, times))
            storage.write_json_document(spark, f"{folder}/_done", finished)
            return result

        # 4. Lookup table through time, from taxon versions.
        lv = write_table(self.lookup_through_time(events, resting, lookup), f"{folder}/lookup_versions")

        # 5. The change feed: upserts, deletes, kills and cascades.
        index_map = F.create_map(
            *[x for s, st in sorted(self.catalog.sources.items()) for x in (F.lit(s), F.lit(st.index))]
        )
        code_map = F.create_map(
            *[x for s, st in sorted(self.catalog.sources.items()) for x in (F.lit(s), F.lit(st.system_code))]
        )
        upserts = events.where(F.col("action").isin("new", "update")).select(
            "source", "key", "g", "rec", "action", F.col("file_name").alias("file"),
        )
        up = E.enrich_at(upserts, lv, self.order).select(
            "g", F.lit(0).alias("sub"), F.col("source").alias("origin"), "file", "source",
            index_map[F.col("source")].alias("index"), "action", "key", F.col("enriched").alias("doc"),
        )
        deletes = events.where(F.col("delete_at").isNotNull()).select(
            F.col("delete_at").alias("g"), F.lit(0).alias("sub"), F.col("source").alias("origin"),
            F.lit(None).cast("string").alias("file"), "source", index_map[F.col("source")].alias("index"),
            F.lit("delete").alias("action"), "key",
            tombstone_json(F.col("key"), code_map[F.col("source")], F.lit("REJECTED")).alias("doc"),
        )
        kills = kill_lines.select(
            "g", F.lit(0).alias("sub"), F.col("source").alias("origin"), F.col("file_name").alias("file"),
            "source", index_map[F.col("source")].alias("index"), F.lit("kill").alias("action"),
            F.col("id").alias("key"),
            tombstone_json(F.col("id"), code_map[F.col("source")], F.lit("REMOVED")).alias("doc"),
        )
        feed = up.unionByName(deletes).unionByName(kills)
        cascade = self.cascade(events, resting, index, lv, steps, ok, index_map)
        if cascade is not None:
            feed = feed.unionByName(cascade)
        feed = feed.join(steps_df.select("g", "rank", "job_id"), "g")
        changes = write_table(feed, f"{folder}/changes", ["rank"])

        # 6. Deletion ledger, audit events, delta files, metrics and reports, all from written tables.
        feed = changes.select("job_id", "index", "action", "doc").hint("rebalance", "job_id", "index", "action")
        storage.together(
            lambda: self.count_deletions(folder, initial_ledger, self.deletions(events, kill_lines, times)),
            lambda: write_table(self.audit_events(changes, times), f"{folder}/audit"),
            lambda: feed.write.mode("overwrite").partitionBy("job_id", "index", "action").text(f"{folder}/deltas"),
            lambda: self.write_metrics(folder, changes, batch_keys, steps_df, failed),
        )
        storage.write_json_document(spark, f"{folder}/_done", finished)
        return result

    # ------------------------------------------------------------------ parts
    def changing(self, states: DataFrame, replaced: list[str], parts: list[str]) -> Column:
        """Whether a record lies in a source that is replaced or in a part that has a named key."""
        part = "part" if "part" in states.columns else f"substring(md5(key), 1, {self.digits})"
        # The first two of these conditions let the scan skip files.
        sources, names = zip(*(place.rsplit("/", 1) for place in parts)) if parts else ((), ())
        named = one_of("source", set(sources)) & one_of(part, set(names))
        return one_of("source", replaced) | (named & one_of(f"concat_ws('/', source, {part})", parts))

    def deletions(self, events: DataFrame, kill_lines: DataFrame, times: DataFrame) -> DataFrame:
        """``recid, status, time, step, sub`` of each record a snapshot lacks and each delete-list line."""
        lacking = events.where(F.col("delete_at").isNotNull()).select(
            F.col("delete_at").alias("g"), F.col("key").alias("recid"), F.lit("REJECTED").alias("status")
        )
        listed = kill_lines.select("g", F.col("id").alias("recid"), F.lit("REMOVED").alias("status"))
        return lacking.unionByName(listed).join(times, "g").select(
            "recid", "status", F.col("batch_time").alias("time"), F.col("g").cast("long").alias("step"),
            F.lit(0).cast("long").alias("sub"),
        )

    def count_deletions(self, folder: str, ledger: DataFrame, deletions: DataFrame) -> None:
        """Write the ledger's new rows; those of other ids stay as they are."""
        if "part" in ledger.columns:
            parts = deletions.select(part_of(F.col("recid"), self.digits)).distinct().collect()
            ledger = ledger.where(one_of("part", [r[0] for r in parts]))
            if not parts:
                deletions = deletions.limit(0)
        named = ledger.join(deletions.select("recid").distinct(), "recid", "left_semi")
        write_table(update_ledger(named, deletions), f"{folder}/ledger")

    def audit_events(self, changes: DataFrame, times: DataFrame) -> DataFrame:
        """One event per job and record id: its last change in the job, at the batch's time.

        Where one step re-emits the same id for several sources, the last source by name counts.
        """
        types = F.create_map(
            *[x for s, st in sorted(self.catalog.sources.items()) for x in (F.lit(s), F.lit(st.record_type))]
        )
        last = F.max(F.struct("g", "sub", "source", "action")).alias("last")
        return (
            changes.groupBy("job_id", "key").agg(last).select("job_id", "key", "last.*").join(times, "g")
            .select("job_id", F.col("key").alias("recid"), F.col("action").alias("state"), "source",
                    types[F.col("source")].alias("type"), F.col("batch_time").alias("ts"))
        )

    def kill_lines(self, steps: list[Step]) -> DataFrame:
        """``g, source, file_name, line_no, id``: every non-empty line of each delete step."""
        kfiles = self._step_files(steps, (KILL,))
        src = self._steps_df(steps).select("g", "source")
        return (
            self.tables.delete_lines().join(kfiles, "file_name").join(src, "g")
            .where(F.col("line") != "")
            .select("g", "source", "file_name", "line_no", F.col("line").alias("id"))
        )

    def touched(self, events: DataFrame) -> DataFrame:
        """``lookup_source, g, name_group`` touched by each taxonomy step."""
        # A reload publishes its records itself and cascades nothing.
        tx = events.where(F.col("source").isin(self.catalog.lookup_sources()) & (F.col("kind") != RELOAD))
        new_group = E.accepted_group(F.col("rec"))
        old_group = E.accepted_group(F.col("prior_rec"))
        if self.triggers == "narrow":
            g = tx.where(F.col("action") == "update").select("source", "g", new_group.alias("name_group"))
        else:
            changed = tx.where(F.col("action").isin("new", "update", "removed")).select(
                "source", "g", F.explode(F.array(new_group, old_group)).alias("name_group")
            )
            dropped = tx.where(F.col("delete_at").isNotNull()).select(
                "source", F.col("delete_at").alias("g"), E.accepted_group(F.col("rec")).alias("name_group")
            )
            g = changed.unionByName(dropped)
        return (
            g.where(F.col("name_group").isNotNull() & (F.col("name_group") != ""))
            .withColumnRenamed("source", "lookup_source").distinct()
        )

    def lookup_through_time(self, events: DataFrame, resting: DataFrame, lookup: DataFrame | None) -> DataFrame:
        """The taxa of each name group, with the steps between which they are in force."""

        def taxa(rows: DataFrame) -> DataFrame:
            rows = documents(rows.where(one_of("source", self.catalog.lookup_sources())))
            rows = rows.withColumn("d", F.try_parse_json("rec"))
            return rows.select(
                "source", F.col("key").alias("taxon_id"),
                F.try_variant_get("d", E.ACCEPTED_GROUP_PATH, "string").alias("name_group"),
                F.to_json(F.expr(E.payload_sql("d"))).alias("payload"), "from_g", "to_g",
            )

        if lookup is None:
            return E.lookup_versions(taxa(events.unionByName(resting_events(resting))))
        # Only groups with a taxon among the events can change; the others stay in force throughout.
        moving = taxa(events)
        keys = ["source", "name_group"]
        groups = moving.select(keys).distinct()
        still = F.lit(0).alias("from_g"), F.lit(None).cast("int").alias("to_g")
        held = lookup.join(groups, keys, "left_semi").select(*keys, F.inline(F.arrays_zip("taxon_ids", "payloads")))
        held = held.select("source", F.col("taxon_ids").alias("taxon_id"), "name_group", F.col("payloads").alias("payload"), *still)
        held = held.join(events.select("source", F.col("key").alias("taxon_id")).distinct(), ["source", "taxon_id"], "left_anti")
        others = lookup.join(groups, keys, "left_anti").select(*keys, *still, "taxon_ids", "payloads")
        return E.lookup_versions(moving.unionByName(held)).unionByName(others)

    def cascade(self, events, resting, index, lv, steps, ok, index_map) -> DataFrame | None:
        lookups = set(self.catalog.lookup_sources())
        tsteps = sorted(s.g for s in ok if s.source in lookups)
        if not tsteps:
            return None
        deps = storage.control_table(
            self.spark, [(lk, d) for lk in sorted(lookups) for d in self.catalog.dependents(lk)],
            "lookup_source string, source string",
        )
        touched = self.touched(events).join(deps, "lookup_source")
        dep_sources = sorted({d for lk in lookups for d in self.catalog.dependents(lk)})
        # Each dependent document is parsed once: its name groups meet the groups
        # each taxonomy step touched, and a hit counts when the step falls in
        # the document's lifetime [g, to_g).  The work grows with the documents
        # and the hits, not with documents times taxonomy steps.
        resting = resting.where(one_of("source", dep_sources))
        versions = documents(events.where(one_of("source", dep_sources))).withColumnRenamed("from_g", "g")
        groups = E.identification_groups(versions, ["g", "to_g"]).drop("ident_pos")
        if index is None:
            others = E.identification_groups(resting_events(resting), ["g", "to_g"]).drop("ident_pos")
        else:
            wanted = touched.select("source", "name_group").distinct()
            others = index.join(wanted, ["source", "name_group"], "left_semi").join(
                events.select("source", "key").distinct(), ["source", "key"], "left_anti"
            ).select("source", "key", F.lit(0).alias("g"), F.lit(None).cast("int").alias("to_g"), "name_group")
            # The scan skips the files of parts without such a record.
            places = F.concat_ws("/", "source", part_of(F.col("key"), self.digits))
            resting = resting.where(self.changing(resting, [], [r[0] for r in others.select(places).distinct().collect()]))
        groups = groups.unionByName(others)
        versions = versions.unionByName(resting_events(resting).select("source", "key", "g", "to_g", "rec"))
        hit = (
            groups.join(touched.withColumnRenamed("g", "t"), ["source", "name_group"])
            .where((F.col("t") >= F.col("g")) & (F.col("to_g").isNull() | (F.col("t") < F.col("to_g"))))
            .select("source", "key", "g", "t")
            .distinct()
        )
        impacted = versions.join(hit, ["source", "key", "g"]).select(
            "source", "key", F.col("t").alias("g"), "rec"
        )
        origin = self._steps_df(steps).select(
            "g", F.col("source").alias("origin"), F.col("first_file").alias("file")
        )
        enriched = E.enrich_at(impacted, lv, self.order).join(origin, "g")
        return enriched.select(
            "g", F.lit(1).alias("sub"), "origin", "file", "source",
            index_map[F.col("source")].alias("index"), F.lit("enrich").alias("action"), "key",
            F.col("enriched").alias("doc"),
        )

    def write_metrics(self, folder, changes, batch_keys, steps_df, failed) -> None:
        spark = self.spark
        metric = F.when(F.col("action") == "enrich", F.concat(F.lit("enrich:"), F.col("index"))).otherwise(
            F.col("action")
        )
        counted = changes.groupBy("g", F.col("origin").alias("source"), "file", metric.alias("metric")).count()
        dups = (
            batch_keys.where(F.col("problem").isNull() & (F.col("n_lines") > 1) & ~F.col("g").isin(list(failed)))
            .groupBy("g", "source", F.col("file_name").alias("file")).count()
            .withColumn("metric", F.lit("duplicates"))
        )
        metrics = counted.unionByName(dups).join(steps_df.select("g", "job_id", "rank"), "g")
        metrics = metrics.groupBy("rank", "job_id", "source", "file", "metric").agg(
            F.sum("count").alias("count")
        )
        metrics = write_table(metrics, f"{folder}/metrics")
        status = spark.createDataFrame(
            [(g, reason) for g, reason in failed.items()] or [(-1, None)], "g int, reason string"
        )
        batches = steps_df.join(status, "g", "left").groupBy("rank", "job_id", "manifest").agg(
            F.sort_array(F.collect_list(F.struct(
                "g", "source", "kind",
                F.when(F.col("reason").isNull(), "applied").otherwise("failed").alias("status"),
                "reason",
            ))).alias("steps")
        )
        per_job = metrics.groupBy("rank").agg(
            F.collect_list(F.struct("source", "file", "metric", "count")).alias("metrics")
        )
        write_table(batches.join(per_job, "rank", "left"), f"{folder}/reports")
