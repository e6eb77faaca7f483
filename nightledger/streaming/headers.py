"""Streaming jobs over the stream of order header rows.

Header rows arrive as Parquet files (one or more per micro-batch, in file
order). Every job keeps its progress and state in a checkpoint folder, so a
stopped stream restarts where it left off without losing or doubling rows;
sinks are written idempotently per batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from nightledger.functions.codes import NO, YES, code_is
from nightledger.functions.dates import calendar_day
from nightledger.operators.report import build_report
from nightledger.schemas import SOURCE_SCHEMAS
from nightledger.sources.store import ReportStore
from nightledger.sources.tables import Sources


def header_stream(
    spark: SparkSession, folder: str, file_glob: str = "*.parquet", files_per_batch: int = 1
) -> DataFrame:
    """Header rows of the Parquet files in ``folder`` matching ``file_glob``, as a
    stream that takes the oldest files first. ``folder`` may be a glob pattern."""
    return (
        spark.readStream.schema(SOURCE_SCHEMAS["customer_order"])
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .option("pathGlobFilter", file_glob)
        .parquet(folder)
    )


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _run(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Run a stream until it has no more data.

    Its state grows with the number of header rows, so RocksDB keeps it on disk.
    """
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        query = writer.trigger(availableNow=True).start()
    finally:
        spark.conf.set(STATE_STORE, before)
    query.awaitTermination()


def _latest_batch(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the newest complete batch folder under ``root`` (``batch=<id>``)."""
    df = spark.read.parquet(root)
    last = df.agg(F.max("batch").alias("b")).collect()[0].b
    return df.where(F.col("batch") == F.lit(last)).drop("batch")


# Store and day totals ------------------------------------------------------------


def store_day_totals(stream: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Two streaming aggregations of sale header rows with an invoice date.

    Distinct rows feed the row and amount totals; distinct (store, day, order)
    triples feed the order count. Both keep one state entry per distinct row
    (late rows for an old day still count, so no watermark may drop them).
    """
    sales = stream.where(code_is(stream.returnOrderInd, NO) & stream.invoiceDate.isNotNull())
    rows = (
        sales.dropDuplicates()
        .groupBy("locationId", calendar_day("invoiceDate").alias("day"))
        .agg(F.count(F.lit(1)).alias("headerRows"), F.sum("totalPrice").alias("total"))
    )
    orders = (
        sales.select("locationId", calendar_day("invoiceDate").alias("day"), "customerOrderId")
        .dropDuplicates()
        .groupBy("locationId", "day")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    return rows, orders


def run_store_day_totals(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    files_per_batch: int = 1,
) -> DataFrame:
    """Maintain the totals under ``out`` until the stream has no more data, then
    return the latest totals: ``locationId, day, orders, headerRows, total``."""
    rows, orders = store_day_totals(header_stream(spark, source, file_glob, files_per_batch))

    def sink(name):
        def write(batch: DataFrame, batch_id: int) -> None:
            batch.write.mode("overwrite").parquet(f"{out}/{name}/batch={batch_id:012d}")

        return write

    for name, df in (("rows", rows), ("orders", orders)):
        writer = df.writeStream.outputMode("complete").foreachBatch(sink(name))
        _run(spark, writer.option("checkpointLocation", f"{checkpoint}/{name}"))
    return read_store_day_totals(spark, out)


def read_store_day_totals(spark: SparkSession, out: str) -> DataFrame:
    rows = _latest_batch(spark, f"{out}/rows")
    orders = _latest_batch(spark, f"{out}/orders")
    return orders.join(rows, ["locationId", "day"], "inner").select(
        "locationId", "day", "orders", "headerRows", "total"
    )


# Return matching ---------------------------------------------------------------


def return_matches(stream: DataFrame) -> DataFrame:
    """Pairs of a return header and its sale header, emitted once both arrived.

    A stream-stream join: each side is deduplicated, then both are kept in
    state until their partner arrives, whichever comes first.
    """
    returns = (
        stream.where(code_is(stream.returnOrderInd, YES) & stream.parentCustomerOrderId.isNotNull())
        .select(
            F.col("customerOrderId").alias("returnOrderId"),
            F.col("parentCustomerOrderId").alias("parentOrderId"),
            F.col("invoiceDate").alias("returnInvoiceDate"),
        )
        .dropDuplicates()
    )
    sales = stream.select(
        F.col("customerOrderId").alias("saleId"),
        F.col("orderStatusId").alias("parentStatusId"),
        F.col("invoiceDate").alias("parentInvoiceDate"),
    ).dropDuplicates()
    return returns.join(sales, returns.parentOrderId == sales.saleId, "inner").select(
        "returnOrderId", "parentOrderId", "parentStatusId", "parentInvoiceDate", "returnInvoiceDate"
    )


def run_return_matching(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    files_per_batch: int = 1,
) -> DataFrame:
    """Append matched pairs to the Parquet table ``out`` until the stream has no
    more data, then return the table."""
    matches = return_matches(header_stream(spark, source, file_glob, files_per_batch))
    writer = matches.writeStream.outputMode("append").format("parquet").option("path", out)
    _run(spark, writer.option("checkpointLocation", checkpoint))
    return spark.read.parquet(out)


# Report maintenance --------------------------------------------------------------


def affected_orders(batch_ids: DataFrame, headers: DataFrame) -> DataFrame:
    """Ids to rebuild for a batch: its own ids and the returns naming one as parent."""
    returns = headers.where(code_is(headers.returnOrderInd, YES)).select(
        "customerOrderId", "parentCustomerOrderId"
    )
    children = returns.join(
        batch_ids.withColumnRenamed("customerOrderId", "parentCustomerOrderId"),
        "parentCustomerOrderId",
        "left_semi",
    ).select("customerOrderId")
    return batch_ids.unionByName(children).distinct()


def maintain_report(
    spark: SparkSession,
    src: Sources,
    source: str,
    store: ReportStore,
    seen_root: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    files_per_batch: int = 1,
) -> ReportStore:
    """Keep ``store``'s report current from the header stream at ``source``.

    Each batch appends its rows to the table of header rows seen so far, then
    rebuilds the report rows of the batch's orders and of the returns that name
    them, from all seen header rows and the other tables, and commits a report
    version in which they replace the old rows of those orders. A batch
    already committed (a replay after a restart) is skipped. Batches are told apart
    by the query id that Spark keeps in ``checkpoint``, so a stream with a new
    checkpoint reads its source anew into the same store, and loses no batch.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        run_id = f"{stream}-{batch_id:012d}"
        done = store.commits().where((F.col("mode") == "stream") & (F.col("runId") == F.lit(run_id)))
        if not done.isEmpty():
            return
        batch.write.mode("overwrite").parquet(f"{seen_root}/{stream}/batch={batch_id:012d}")
        seen = spark.read.schema(SOURCE_SCHEMAS["customer_order"]).parquet(f"{seen_root}/{stream}")
        ids = batch.select("customerOrderId").distinct()
        affected = affected_orders(ids, seen).checkpoint()
        rebuilt = build_report(src.replace(customer_order=seen), order_ids=affected)
        staged = store.stage_changes(rebuilt, affected.withColumn("returnsOnly", F.lit(False)), run_id)
        store.commit(staged, "stream", None, _now())
        store.merge_layers(_now())

    q = (
        header_stream(spark, source, file_glob, files_per_batch)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return store


def _now():
    from nightledger.plans.jobs import utc_now

    return utc_now()
