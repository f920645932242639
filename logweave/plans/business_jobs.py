"""Jobs on what the messages and files say: members, orders, accounts and errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.formats import LOG_LINE, NAME, SPACE, TIMED_LOG_LINE
from logweave.functions.text import decode_utf8, split_lines
from logweave.operators.ordered import last_before
from logweave.operators.records import record_columns
from logweave.session import scratch_folder
from logweave.sources.tables import read_table
from logweave.sources.topics import read_topics

MEMBER_LINE = rf"\A{SPACE}*({NAME}){SPACE}+(-?[0-9]{{1,18}}){SPACE}*\z"


def member_balances(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Sum of the numbers on ``<name> <number>`` lines per name.

    Files with identical content are one upload, counted under their smallest
    id.  Lines that do not parse go to ``out/quarantine`` with file, line number
    and text; balances are written to ``out/balances``.
    """
    out = out or scratch_folder(spark, "member-balances")
    uploads = read_table(spark, folder, "text_files").groupBy("content").agg(F.min("file_id").alias("file_id"))
    lines = (uploads.select("file_id", F.posexplode(split_lines("content")).alias("at", "line"))
             .where(~F.col("line").rlike(rf"\A{SPACE}*\z")))
    valid = F.col("line").rlike(MEMBER_LINE)
    (lines.where(~valid).select("file_id", (F.col("at") + 1).alias("line_no"), "line")
     .write.parquet(f"{out}/quarantine"))
    number = F.regexp_extract("line", MEMBER_LINE, 2).cast("decimal(18,0)")
    (lines.where(valid).groupBy(F.regexp_extract("line", MEMBER_LINE, 1).alias("member"))
     .agg(F.count(F.lit(1)).alias("n_lines"), F.sum(number).cast("decimal(38,0)").alias("balance"))
     .write.parquet(f"{out}/balances"))
    return spark.read.parquet(f"{out}/balances")


def error_groups(spark: SparkSession, folder: str, topic: str = "dev_log") -> DataFrame:
    """Errors of an application log by service and message.

    A record's first line reads ``<level> <service> <message> req=<rest>``;
    more lines are a stack trace.  Records that read otherwise are left out.
    """
    records = record_columns(read_topics(spark, folder, [topic]), "value", "timestamp")
    text = decode_utf8("value")
    line = F.substring_index(text, "\n", 1)
    errors = (records.select("timestamp", text.contains("\n").alias("traced"), line.alias("line"))
              .where(F.col("line").startswith("ERROR ") & F.col("line").rlike(LOG_LINE)))
    return (errors.groupBy(F.regexp_extract("line", LOG_LINE, 2).alias("service"),
                           F.regexp_extract("line", LOG_LINE, 3).alias("message"))
            .agg(F.count(F.lit(1)).alias("n_errors"), F.count_if("traced").alias("n_traces"),
                 F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")))


def service_response_times(spark: SparkSession, folder: str, topic: str = "dev_log") -> DataFrame:
    """Requests, errors and 95th percentile of the response time per service and hour.

    A request is a record whose first line ends in ``req=<id> ms=<n>`` and
    optional text.  The percentile is exact: tasks count the response times
    that occur, so a busy service shuffles one table of counts per task.
    """
    records = record_columns(read_topics(spark, folder, [topic]), "value", "timestamp")
    requests = (records.select("timestamp", F.substring_index(decode_utf8("value"), "\n", 1).alias("line"))
                .where(F.col("line").rlike(TIMED_LOG_LINE))
                .select(F.date_trunc("hour", "timestamp").alias("hour_start"),
                        F.regexp_extract("line", TIMED_LOG_LINE, 2).alias("service"),
                        F.col("line").startswith("ERROR ").alias("failed"),
                        F.regexp_extract("line", TIMED_LOG_LINE, 4).cast("bigint").alias("ms")))
    return requests.groupBy("hour_start", "service").agg(
        F.count(F.lit(1)).alias("n_requests"), F.count_if("failed").alias("n_errors"),
        F.expr("percentile_disc(0.95) within group (order by ms)").cast("bigint").alias("p95_ms"))


def order_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Every order with the account line of its customer that was valid at its time.

    That is the latest line of the same key not after the order; a null value
    deletes the account.  Keys are cut into hours, so a busy customer is spread
    over many tasks.
    """
    records = record_columns(read_topics(spark, folder, ["order_record", "member_account"]),
                             "key", "value", "timestamp")
    is_order = F.col("topic") == "order_record"
    lines = records.select(
        "partition", "offset", "timestamp", "key", F.when(is_order, F.col("value")).alias("value"),
        is_order.alias("is_order"),
        F.when(~is_order, F.struct("timestamp", "value")).alias("account"))
    keyed = last_before(
        lines.where("key is not null"), ["key"],
        [F.col(c) for c in ("timestamp", "is_order", "partition", "offset")], "account",
        F.coalesce(F.date_trunc("hour", "timestamp"), F.lit("0001-01-01").cast("timestamp")))
    orders = keyed.unionByName(lines.where("key is null")).where("is_order")
    account = F.col("account.value")
    return orders.select(
        "partition", "offset", "timestamp", decode_utf8("key").alias("key"),
        decode_utf8("value").alias("value"), decode_utf8(account).alias("account"),
        F.when(account.isNotNull(), F.col("account.timestamp")).alias("account_time"))
