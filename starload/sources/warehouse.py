"""Warehouse storage on plain Parquet.

Every batch writes its own folders, and the load mark is written last::

    <root>/dim_users/batch_id=<b>/                 full user dimension after b, bucketed
    <root>/dim_products/batch_id=<b>/              full product dimension after b, bucketed
    <root>/fact_orders/batch_id=<b>/date_sk=<d>/   the facts b added
    <root>/cdim_calendar/batch_id=<b>/year=<y>/    full calendar after b
    <root>/load_log/batch_id=<b>/                  what b did
    <root>/dropped_orders/batch_id=<b>/            order lines b could not resolve
    <root>/load_marks/                             append-only commit log
    <root>/retry_queue/batch_id=<b>/               lines still unresolved after b
    <root>/recovered_orders/batch_id=<b>/          facts of earlier lines that b made resolvable
    <root>/late_facts/revision=<n>/batch_id=<b>/   facts of files that came after b was committed
    <root>/late_revisions/                         append-only log: which revision holds for b
    <root>/erased_users/, <root>/erasures/         copy and log of an erasure (see starload.plans.erasure)

Late facts belong to committed batches, so their folders are never changed. A new revision
is written beside them and takes effect with one row in the log. A stop before that leaves
the old one in force.

Readers take dimensions and the calendar at the mark and facts up to the mark, so a
batch that failed half-way is invisible, and its rerun overwrites only its own
folders. One writer per warehouse is assumed.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from starload.functions import key_text, packed_key, surrogate_key
from starload.session import session_conf
from starload.sources import schemas

DEFAULT_BUCKETS = 20
# Target rows per bucket file of a dimension state.
ROWS_PER_FILE = 5_000_000
# Facts are mostly hexadecimal keys, which zstd halves and Spark's default leaves as they are.
KEY_COMPRESSION = "zstd"


def _clustered(facts: DataFrame, *columns: str) -> DataFrame:
    """``facts`` rebalanced by ``columns``. Keys are MD5 texts, most of what a fact takes: those of
    the order and, where ``facts`` have its id, of the user are made again from the ids. The others
    travel in half the size."""
    made = {"order_sk": "order_id", **({"user_sk": "user_id"} if "user_id" in facts.columns else {})}
    texts = [key for key in ("user_sk", "product_sk") if key not in made]
    spread = facts.drop(*made).withColumns({key: packed_key(key) for key in texts}).hint("rebalance", *columns)
    return spread.withColumns({**{key: surrogate_key(of) for key, of in made.items()}, **{key: key_text(key) for key in texts}})


def _with_user(facts: DataFrame, columns: list[str]) -> DataFrame:
    """``facts`` with these columns, and the user's id if they have it."""
    return facts.select(*columns, *(["user_id"] if "user_id" in facts.columns else []))


def _with_batch(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField("batch_id", StringType(), True)])


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


class Warehouse:
    """A star-schema warehouse under ``root`` for loader ``etl_name``.

    ``price_type`` is the precision of stored prices and stays the same for its lifetime."""

    def __init__(
        self, spark: SparkSession, root: str, etl_name: str = "sales", buckets: int = DEFAULT_BUCKETS,
        price_type: DecimalType = schemas.PRICE_TYPE,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.etl_name = etl_name
        self.buckets = buckets
        self.price_type = price_type
        self.product_schema = schemas.product_schema(price_type)
        self._tag = hashlib.md5(self.root.encode()).hexdigest()[:10]

    # ---- paths ---------------------------------------------------------------

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def batch_path(self, table: str, batch_id: str) -> str:
        return f"{self.root}/{table}/batch_id={batch_id}"

    # ---- load marks ----------------------------------------------------------

    def marks_log(self) -> DataFrame:
        """Every commit in the log (possibly none)."""
        path = self.path("load_marks")
        try:
            return self.spark.read.schema(schemas.LOAD_MARKS).parquet(path)
        except Exception as exc:  # the log folder does not exist before the first commit
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], schemas.LOAD_MARKS)
            raise

    def mark(self) -> str | None:
        """This loader's mark: the greatest label it committed, or None."""
        from starload.operators.marks import current_marks

        rows = current_marks(self.marks_log()).where(F.col("etl_name") == self.etl_name).collect()
        return rows[0].loaded_until if rows else None

    def commit(self, batch_id: str, committed_at: dt.datetime | None = None) -> None:
        """Append a commit of ``batch_id`` to the log."""
        when = committed_at or dt.datetime.now(dt.timezone.utc)
        row = self.spark.createDataFrame([(self.etl_name, batch_id, when)], schemas.LOAD_MARKS)
        row.coalesce(1).write.mode("append").parquet(self.path("load_marks"))

    def import_marks(self, log: DataFrame) -> None:
        """Append an existing commit log, for example one kept by an earlier system."""
        log.select(*schemas.columns(schemas.LOAD_MARKS)).coalesce(1).write.mode("append").parquet(
            self.path("load_marks")
        )

    # ---- writers -------------------------------------------------------------

    def _write_bucketed(
        self, df: DataFrame, table: str, batch_id: str, schema: StructType, key: str, rows_hint: int | None
    ) -> None:
        """Bucketed write of one state. Rows are hash-partitioned on the key into a
        multiple of the bucket count, with Spark's bucketing hash, so every task holds
        part of exactly one bucket and writes one sorted file; a large dimension is
        written by ``files_per_bucket`` tasks per bucket instead of by one."""
        name = self._register(table, batch_id, schema, key)
        per_bucket = max(1, -(-(rows_hint or 0) // (ROWS_PER_FILE * self.buckets)))
        df.select(*schemas.columns(schema)).repartition(self.buckets * per_bucket, key).write.insertInto(
            name, overwrite=True
        )

    def _register(self, table: str, batch_id: str, schema: StructType, key: str) -> str:
        """Register a state folder in the session catalog with its bucket spec."""
        location = self.batch_path(table, batch_id)
        name = f"starload_{table}_{self._tag}_{batch_id.replace('-', '_')}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING parquet "
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )
        return name

    def bucketed_users(self, batch_id: str) -> DataFrame:
        """The user dimension of ``batch_id`` read through the catalog, so joins and
        aggregations on user_sk use its buckets instead of shuffling it. Bucket specs
        live in the catalog, so a new session registers the folder again here."""
        return self.spark.table(self._register("dim_users", batch_id, schemas.DIM_USERS, "user_sk"))

    def bucketed_products(self, batch_id: str) -> DataFrame:
        """The product dimension of ``batch_id`` read with its buckets on product_sk."""
        return self.spark.table(self._register("dim_products", batch_id, self.product_schema, "product_sk"))

    def write_users(self, df: DataFrame, batch_id: str, rows_hint: int | None = None) -> None:
        """Replace the user dimension state of ``batch_id``: hash buckets on user_sk.

        ``rows_hint`` (for example the previous state's size) sizes the write."""
        self._write_bucketed(df, "dim_users", batch_id, schemas.DIM_USERS, "user_sk", rows_hint)

    def write_products(self, df: DataFrame, batch_id: str, rows_hint: int | None = None) -> None:
        """Replace the product dimension state of ``batch_id``: hash buckets on product_sk."""
        self._write_bucketed(df, "dim_products", batch_id, self.product_schema, "product_sk", rows_hint)

    def write_facts(self, df: DataFrame, batch_id: str) -> None:
        """Replace the facts added by ``batch_id``, one folder per date_sk.

        Rows are clustered by date_sk with a rebalance, so a day is written by few
        tasks while adaptive execution splits a very busy day across several. The
        smallest partition adaptive execution keeps is lowered for this write, so a
        small batch spread over hundreds of days is still written by many tasks. With a
        ``user_id`` besides the table's columns, less is shuffled."""
        columns = schemas.columns(schemas.FACT_ORDERS)
        with session_conf(self.spark, **{"spark.sql.adaptive.coalescePartitions.minPartitionSize": "64KB"}):
            (
                _clustered(_with_user(df, columns), "date_sk").select(*columns)
                .write.mode("overwrite")
                .option("compression", KEY_COMPRESSION)
                .partitionBy("date_sk")
                .parquet(self.batch_path("fact_orders", batch_id))
            )

    def write_calendar(self, df: DataFrame, batch_id: str) -> None:
        """Replace the calendar state of ``batch_id``, one folder per year."""
        (
            df.select(*schemas.columns(schemas.CALENDAR))
            .repartition("year")
            .write.mode("overwrite")
            .partitionBy("year")
            .parquet(self.batch_path("cdim_calendar", batch_id))
        )

    def write_dropped(self, df: DataFrame, batch_id: str) -> None:
        """Replace the unresolved order lines of ``batch_id``; adaptive execution sizes
        the files, so many drops are written by many tasks and few drops by one."""
        df.hint("rebalance").write.mode("overwrite").parquet(self.batch_path("dropped_orders", batch_id))

    def write_recovered(self, facts: DataFrame, queue: DataFrame, batch_id: str) -> None:
        """Replace what ``batch_id`` made of earlier lines: facts, and lines that wait on."""
        facts.select(*schemas.columns(schemas.RECOVERED_FACTS)).hint("rebalance").write.mode("overwrite").parquet(
            self.batch_path("recovered_orders", batch_id)
        )
        waiting = queue.withColumnRenamed("batch_id", "order_batch").select(*schemas.columns(schemas.RETRY_QUEUE))
        waiting.hint("rebalance").write.mode("overwrite").parquet(self.batch_path("retry_queue", batch_id))

    def write_late_facts(self, facts: DataFrame, batches: list[str]) -> None:
        """Make ``facts`` the late facts of ``batches``; those of other batches stay.

        ``facts`` may derive from the revision in force. All batches change together, when
        the log gets its new rows."""
        revision = max((n for n, _ in self._late_revisions().values()), default=0) + 1
        root = f"{self.path('late_facts')}/revision={revision}"
        kept = _clustered(facts.select(*schemas.columns(schemas.LATE_FACTS)), "batch_id")
        kept.write.mode("overwrite").option("compression", KEY_COMPRESSION).partitionBy("batch_id").parquet(root)
        written = self.spark.read.schema(schemas.LATE_FACTS).parquet(root).select("batch_id").distinct()
        filled = {r.batch_id for r in written.collect()}
        log = self.spark.createDataFrame([(b, revision, b in filled) for b in batches], schemas.LATE_REVISIONS)
        log.coalesce(1).write.mode("append").parquet(self.path("late_revisions"))

    def write_fact_history(self, facts: DataFrame) -> None:
        """Write the facts of many batches at once, each to its own folders by ``date_sk``. With a
        ``user_id`` besides the table's columns, less is shuffled."""
        columns = schemas.columns(_with_batch(schemas.FACT_ORDERS))
        _clustered(_with_user(facts, columns), "batch_id", "date_sk").select(*columns).write.mode("overwrite").option(
            "compression", KEY_COMPRESSION
        ).partitionBy("batch_id", "date_sk").parquet(self.path("fact_orders"))

    def write_log(self, row: dict, batch_id: str) -> None:
        """Replace the load report of ``batch_id``."""
        values = tuple(row.get(c) if c != "batch_id" else batch_id for c in schemas.columns(schemas.LOAD_LOG))
        self.spark.createDataFrame([values], schemas.LOAD_LOG).drop("batch_id").coalesce(1).write.mode(
            "overwrite"
        ).parquet(self.batch_path("load_log", batch_id))

    # ---- readers -------------------------------------------------------------

    def _read_state(self, table: str, schema: StructType, batch_id: str | None) -> DataFrame:
        if batch_id is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.batch_path(table, batch_id)).select(
            *schemas.columns(schema)
        )

    def users_at(self, batch_id: str | None) -> DataFrame:
        """The user dimension as written by ``batch_id`` (empty for None)."""
        return self._read_state("dim_users", schemas.DIM_USERS, batch_id)

    def user_states(self, batches: list[str]) -> DataFrame:
        """The user dimension as each of ``batches`` left it, with ``batch_id``."""
        states = self.spark.read.schema(schemas.USER_STATES).parquet(self.path("dim_users"))
        return states.where(F.col("batch_id").isin(batches))

    def log_erasure(self, batches: list[str], finished: bool) -> None:
        """Record that an erased copy of these user states is whole, or in force."""
        now = dt.datetime.now(dt.timezone.utc)
        row = self.spark.createDataFrame([(batches, finished, now)], schemas.ERASURES)
        row.coalesce(1).write.mode("append").parquet(self.path("erasures"))

    def open_erasure(self) -> list[str]:
        """The batches whose erased copy is whole but not in force yet."""
        try:
            last = self.spark.read.schema(schemas.ERASURES).parquet(self.path("erasures")).orderBy(F.desc("logged_at")).first()
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return []
            raise
        return [] if last.finished else last.batches

    def products_at(self, batch_id: str | None) -> DataFrame:
        """The product dimension as written by ``batch_id`` (empty for None)."""
        return self._read_state("dim_products", self.product_schema, batch_id)

    def calendar_at(self, batch_id: str | None) -> DataFrame:
        """The calendar as written by ``batch_id`` (empty for None)."""
        if batch_id is None:
            return self.spark.createDataFrame([], schemas.CALENDAR)
        df = self.spark.read.schema(schemas.CALENDAR).option("basePath", self.batch_path("cdim_calendar", batch_id))
        return df.parquet(self.batch_path("cdim_calendar", batch_id)).select(*schemas.columns(schemas.CALENDAR))

    def _read_batches(self, table: str, schema: StructType, batch_id: str | None) -> DataFrame | None:
        """What batches at or below ``batch_id`` wrote to a table, with their ``batch_id``;
        None if none did. Folders of later, uncommitted batches are pruned away."""
        if batch_id is None:
            return None
        try:
            df = self.spark.read.schema(_with_batch(schema)).option("basePath", self.path(table)).parquet(self.path(table))
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise
        return df.where(F.col("batch_id") <= F.lit(batch_id)).select(*schemas.columns(schema), "batch_id")

    def facts_upto(self, batch_id: str | None) -> DataFrame:
        """Facts of every batch at or below ``batch_id``, with their ``batch_id``: those that
        the batches loaded, those of earlier lines that they recovered, and late ones."""
        schema = _with_batch(schemas.FACT_ORDERS)
        tables = [self._read_batches("fact_orders", schemas.FACT_ORDERS, batch_id),
                  self._read_batches("recovered_orders", schemas.RECOVERED_FACTS, batch_id), self._late_facts(batch_id)]
        found = [df.select(*schemas.columns(schema)) for df in tables if df is not None]
        return reduce(DataFrame.unionByName, found) if found else self.spark.createDataFrame([], schema)

    def facts_of(self, batch_id: str) -> DataFrame:
        """The facts one batch added."""
        return self.facts_upto(batch_id).where(F.col("batch_id") == F.lit(batch_id)).drop("batch_id")

    def recovered_upto(self, batch_id: str | None) -> DataFrame:
        """Facts recovered by batches at or below ``batch_id``, which is the recovering one."""
        found = self._read_batches("recovered_orders", schemas.RECOVERED_FACTS, batch_id)
        return self.spark.createDataFrame([], _with_batch(schemas.RECOVERED_FACTS)) if found is None else found

    def retry_queue_at(self, batch_id: str | None) -> DataFrame:
        """Order lines that wait for their user or product after ``batch_id``."""
        found = self._read_batches("retry_queue", schemas.RETRY_QUEUE, batch_id)
        if found is None:
            return self.spark.createDataFrame([], schemas.ORDER_LINES)
        queue = found.where(F.col("batch_id") == F.lit(batch_id)).drop("batch_id").withColumnRenamed("order_batch", "batch_id")
        return queue.select(*schemas.columns(schemas.ORDER_LINES))

    def _late_revisions(self) -> dict[str, tuple[int, bool]]:
        """Per batch the revision of its late facts that is in force, and whether it has any."""
        try:
            log = self.spark.read.schema(schemas.LATE_REVISIONS).parquet(self.path("late_revisions"))
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return {}
            raise
        rows = log.groupBy("batch_id").agg(F.max(F.struct("revision", "has_facts")).alias("last")).collect()
        return {r.batch_id: tuple(r.last) for r in rows}

    def _late_facts(self, batch_id: str | None) -> DataFrame | None:
        root = self.path("late_facts")
        in_force = self._late_revisions().items() if batch_id is not None else ()
        paths = [f"{root}/revision={n}/batch_id={b}" for b, (n, filled) in in_force if filled and b <= batch_id]
        if not paths:
            return None
        late = self.spark.read.schema(schemas.LATE_FACTS).option("basePath", root).parquet(*paths)
        return late.select(*schemas.columns(schemas.LATE_FACTS))

    def late_facts(self, batch_id: str | None) -> DataFrame:
        """Late facts of batches at or below ``batch_id`` with their natural keys, file and the
        mark at which they were resolved."""
        found = self._late_facts(batch_id)
        return self.spark.createDataFrame([], schemas.LATE_FACTS) if found is None else found

    def star(self, batch_id: str | None = None):
        """The star as readers see it: dimensions and calendar as of ``batch_id`` (default:
        the mark) and every fact up to it."""
        from starload.plans.backfill import Star

        last = self.last_report(batch_id if batch_id is not None else self.mark())
        at = last.get("batch_id")
        return Star(self.users_at(at), self.products_at(at), self.facts_upto(at), self.calendar_at(at))

    def load_log(self, batch_id: str | None) -> DataFrame:
        """Load reports of every batch at or below ``batch_id``."""
        if batch_id is None:
            return self.spark.createDataFrame([], schemas.LOAD_LOG)
        try:
            df = self.spark.read.schema(schemas.LOAD_LOG).option("basePath", self.path("load_log")).parquet(
                self.path("load_log")
            )
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], schemas.LOAD_LOG)
            raise
        return df.where(F.col("batch_id") <= F.lit(batch_id)).select(*schemas.columns(schemas.LOAD_LOG))

    def last_report(self, batch_id: str | None) -> dict:
        """The report of the last batch loaded at or below ``batch_id`` (empty when there
        is none). A mark may name a date without a drop; this batch holds the state then."""
        row = self.load_log(batch_id).orderBy(F.desc("batch_id")).first()
        return row.asDict() if row else {}

    def dropped_upto(self, batch_id: str | None) -> DataFrame:
        """Unresolved order lines of every batch at or below ``batch_id``."""
        from starload.plans.loader import DROPPED_SCHEMA

        schema = _with_batch(DROPPED_SCHEMA)
        if batch_id is None:
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(schema).option("basePath", self.path("dropped_orders")).parquet(
            self.path("dropped_orders")
        )
        return df.where(F.col("batch_id") <= F.lit(batch_id))
