"""Message jobs over the tab-separated message lines (``tweet_lines``).

Lines are parsed tolerantly, tagged with their first whole-token cashtag
and then routed, counted, listed or paired. Every query takes a session and
the folder holding the ``tweet_lines`` table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold import tables
from sparkfold.functions.cashtags import cashtag_tokens, is_cashtag
from sparkfold.functions.dates import message_day
from sparkfold.functions.numbers import safe_corr
from sparkfold.functions.text import left_pad, tokens
from sparkfold.operators import series
from sparkfold.operators.ordering import position_within
from sparkfold.plans.prices import daily_closes
from sparkfold.session import kept
from sparkfold.sources import messages as msg_src
from sparkfold.sources.files import read_messages
from sparkfold.sources.text import select_files, write_by_key, write_tsv

ROUTED_COLUMNS = ["id", "user_id", "tweet", "created_at", "ticker"]
# Minimum widths of the id, user and text fields in a routed line.
ROUTED_WIDTHS = (20, 20, 140)


def tweet_lines(spark: SparkSession, root: str) -> DataFrame:
    """The ``tweet_lines`` table of (file, line) rows."""
    return tables.load(spark, root, "tweet_lines")


def messages(spark: SparkSession, root: str) -> DataFrame:
    """Parsed messages, each tagged with its first whole-token cashtag or NULL."""
    return msg_src.parse_messages(tweet_lines(spark, root))


def tagged(spark: SparkSession, root: str) -> DataFrame:
    """Parsed messages that carry a cashtag."""
    return messages(spark, root).where(F.col("ticker").isNotNull())


# ---------------------------------------------------------------- ingest

def message_ingest(spark: SparkSession, root: str, out: str | None = None,
                   quarantine: str | None = None) -> DataFrame:
    """Parsed messages; optionally written, with rejected lines set aside."""
    classified = msg_src.classify_messages(tweet_lines(spark, root))
    with kept(classified, bool(out and quarantine)) as rows:
        if out:
            msg_src.accepted_messages(rows).write.mode("overwrite").parquet(out)
        if quarantine:
            msg_src.rejected_messages(rows).write.mode("overwrite").parquet(quarantine)
    return msg_src.accepted_messages(classified)


def message_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Rejected message lines counted per file and reason."""
    classified = msg_src.classify_messages(tweet_lines(spark, root))
    return (msg_src.rejected_messages(classified)
            .groupBy("file", "reason").agg(F.count(F.lit(1)).alias("lines")))


def tag_messages(spark: SparkSession, root: str) -> DataFrame:
    """Each parsed message's id and text with its first whole-token cashtag, or NULL."""
    return messages(spark, root).select("id", "tweet", "ticker")


def union_hour_files(spark: SparkSession, root: str,
                     first: Iterable[str] | None = None, second: Iterable[str] | None = None,
                     first_day: str = "20140106", second_day: str = "20140107") -> DataFrame:
    """Parsed messages of two sets of hourly files, one after the other, as a
    bag. Without explicit file lists each set is one day's files."""
    lines = tweet_lines(spark, root)

    def part(files, day):
        chosen = select_files(lines, files=files) if files is not None else \
            select_files(lines, prefixes=[f"{day}/"])
        return msg_src.parse_messages(chosen)

    return part(first, first_day).unionByName(part(second, second_day))


# ---------------------------------------------------------------- routing

def render_routed_line(df: DataFrame) -> DataFrame:
    """(output, line): the ticker without '$' and the padded text line."""
    w_id, w_user, w_text = ROUTED_WIDTHS
    line = F.concat_ws("\t",
                       left_pad(F.col("id").cast("string"), w_id),
                       left_pad(F.col("user_id"), w_user),
                       left_pad(F.col("tweet"), w_text),
                       F.col("created_at"))
    return df.select(F.substring("ticker", 2, 1 << 20).alias("output"), line.alias("line"))


def route_tagged(parsed: DataFrame, out: str | None = None) -> DataFrame:
    """The tagged rows of parsed messages. With ``out``, writes
    ``out/by_ticker/output=<TICKER>/`` padded lines and ``out/all/`` as one
    headerless tab-separated table."""
    routed = parsed.where(F.col("ticker").isNotNull()).select(*ROUTED_COLUMNS)
    if out:
        # Both outputs come from the same rows, parsed once.
        with kept(routed) as rows:
            write_by_key(render_routed_line(rows), f"{out}/by_ticker", "output", "line")
            write_tsv(rows, f"{out}/all")
    return routed


def cashtag_routing(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Tagged messages of all hourly files of the ``tweet_lines`` table,
    routed as in :func:`route_tagged`."""
    return route_tagged(messages(spark, root), out)


def route_message_files(spark: SparkSession, paths: str | list[str], out: str | None = None) -> DataFrame:
    """The same routing for message files read from ``paths``."""
    return route_tagged(read_messages(spark, paths), out)


def ticker_file_split(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Tagged messages as padded lines; with ``out`` written to one folder per ticker."""
    lines = render_routed_line(tagged(spark, root))
    if out:
        write_by_key(lines, out, "output", "line")
    return lines


def dedupe_messages(spark: SparkSession, root: str, columns: Iterable[str] = ROUTED_COLUMNS) -> DataFrame:
    """One row per distinct parsed message; copies collapse map-side first.
    Callers that need only some ``columns`` get their distinct values, without
    the texts being shuffled."""
    return messages(spark, root).select(*columns).distinct()


# ---------------------------------------------------------------- tokens

def flat_map_tags(spark: SparkSession, root: str) -> DataFrame:
    """One row per cashtag token of each message, with its token position."""
    toks = tokens(F.upper(F.col("tweet")))
    exploded = messages(spark, root).select("id", F.posexplode(toks).alias("pos", "tag"))
    return exploded.where(is_cashtag(F.col("tag"))).select(
        "id", (F.col("pos") + 1).cast("int").alias("position"), "tag")


def message_token_arrays(spark: SparkSession, root: str) -> DataFrame:
    """Per message, array functions over its tokens: count, first token, cashtags in order and the
    distinct cashtags sorted."""
    toks = tokens(F.col("tweet"))
    base = messages(spark, root).select("id", toks.alias("_t"), cashtag_tokens(F.col("tweet")).alias("cashtags"))
    distinct = F.array_sort(F.array_distinct("cashtags"))
    return base.select(
        "id", F.size("_t").alias("n_tokens"), F.get("_t", 0).alias("first_token"),
        "cashtags", distinct.alias("distinct_cashtags"), F.size(distinct).alias("n_distinct"))


def tweet_ticker_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every ordered-by-position pair of cashtag occurrences within a message.

    Each tag is paired with those after it in its own message, one tag at a
    time, so there is no join, no shuffle and no array of all pairs.
    """
    tags = cashtag_tokens(F.col("tweet"))
    base = messages(spark, root).select("id", tags.alias("_tags"))
    firsts = base.where(F.size("_tags") > 1).select("id", "_tags", F.posexplode("_tags").alias("_i", "tag1"))
    return firsts.select("id", "tag1", F.explode(F.slice("_tags", F.col("_i") + 2, F.size("_tags"))).alias("tag2"))


def ticker_cooccurrence_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per unordered pair of different tickers, the distinct message ids
    mentioning both, beside each ticker's own distinct ids and their
    Jaccard index ``both / (first + second - both)``.

    One generator emits, per message, each of its sorted distinct tags
    alone (``tag2`` NULL) and every pair of them, so there is no join
    between messages and the messages are parsed once. Entries are made
    distinct per (tag1, tag2, id) first, which spreads a hot pair or ticker
    over many tasks by id, then counted with map-side combine. The pair and
    single rows are told apart by an aggregate output, so both sides read
    the same shuffle; the single side has one row per ticker.
    """
    tags = F.array_sort(F.array_distinct(cashtag_tokens(F.col("tweet"))))
    base = messages(spark, root).select("id", tags.alias("_tags")).where(F.size("_tags") > 0)
    firsts = base.select("id", "_tags", F.posexplode("_tags").alias("_i", "tag1"))
    partners = F.concat(F.array(F.lit(None).cast("string")), F.slice("_tags", F.col("_i") + 2, F.size("_tags")))
    counted = (firsts.select("id", "tag1", F.explode(partners).alias("tag2")).distinct()
                   .groupBy("tag1", "tag2")
                   .agg(F.count(F.lit(1)).alias("messages"), F.max(F.col("tag2").isNull()).alias("_single")))
    both = counted.where(~F.col("_single")).select("tag1", "tag2", "messages")
    single = counted.where(F.col("_single"))
    first = single.select("tag1", F.col("messages").alias("tag1_messages"))
    second = single.select(F.col("tag1").alias("_tag2"), F.col("messages").alias("tag2_messages"))
    # A plain equality on tag2 would let the optimizer infer "tag2 is not
    # NULL" and push it under the pair side's aggregate, which then no longer
    # matches the single side and its messages would be parsed again; pair
    # rows never have a NULL tag2, so the null-safe equality gives the same rows.
    with_first = both.join(first, "tag1")
    joined = with_first.join(second, with_first["tag2"].eqNullSafe(second["_tag2"]))
    union = F.col("tag1_messages") + F.col("tag2_messages") - F.col("messages")
    return joined.select("tag1", "tag2", "messages", "tag1_messages", "tag2_messages",
                         (F.col("messages") / union.cast("double")).alias("jaccard"))


# ---------------------------------------------------------------- counts

def mention_counts_by_ticker(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct ids per ticker, in two aggregation levels so a hot
    ticker's distinct ids are spread over many tasks."""
    per_id = tagged(spark, root).groupBy("ticker", "id").agg(F.count(F.lit(1)).alias("_copies"))
    return per_id.groupBy("ticker").agg(
        F.sum("_copies").alias("mentions"), F.count(F.lit(1)).alias("messages"))


def ticker_user_reach(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker: tagged message rows, distinct users mentioning it, the
    largest number of rows from one user and that user's share of the rows,
    a measure of how concentrated the talk about a ticker is.

    Rows are counted per (ticker, user) first, so a hot ticker is spread over
    many tasks by user before the per-ticker step; a hot (ticker, user) pair
    is combined map-side."""
    per_user = tagged(spark, root).groupBy("ticker", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    agg = per_user.groupBy("ticker").agg(
        F.sum("_n").alias("messages"), F.count(F.lit(1)).alias("users"), F.max("_n").alias("top_user_messages"))
    return agg.withColumn("top_user_share", F.col("top_user_messages") / F.col("messages").cast("double"))


def user_message_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per user, the parsed messages and how many carry a cashtag, to expose the heaviest accounts."""
    return messages(spark, root).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("messages"), F.count("ticker").alias("tagged"))


def ticker_hourly_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Mentions of each ticker per hourly file."""
    return tagged(spark, root).groupBy("ticker", "file").agg(F.count(F.lit(1)).alias("mentions"))


def ticker_message_chunks(spark: SparkSession, root: str, chunk_size: int = 10_000) -> DataFrame:
    """Per ticker, position-aligned lists of ids, users and times in chunks of
    at most ``chunk_size`` entries, one row per (ticker, chunk).

    Each ticker's rows are numbered in list order by a range-partitioned
    sort, so a ticker holding a large share of the rows is numbered by many
    tasks; entry p goes to chunk (p - 1) div ``chunk_size``, and no group
    gathered in one place exceeds ``chunk_size`` rows. Concatenating a
    ticker's chunks in chunk order gives its full lists; ``first_position``
    is the 1-based list position of a chunk's first entry.
    """
    if chunk_size < 1:
        raise ValueError("chunk_size must be at least 1")
    rows = tagged(spark, root).select("ticker", "id", "user_id", "tweet", "created_at")
    order = [F.col("id"), F.col("user_id"), F.col("tweet"), F.col("created_at")]
    numbered = position_within(rows, ["ticker"], order, "_p")
    chunk = F.floor((F.col("_p") - 1) / F.lit(chunk_size)).cast("long")
    per = numbered.groupBy("ticker", chunk.alias("chunk")).agg(
        F.array_sort(F.collect_list(F.struct("_p", "id", "user_id", "created_at"))).alias("_r"))
    return per.select(
        "ticker", "chunk",
        F.get("_r", 0)["_p"].alias("first_position"),
        F.transform("_r", lambda e: e["id"]).alias("ids"),
        F.transform("_r", lambda e: e["user_id"]).alias("user_ids"),
        F.transform("_r", lambda e: e["created_at"]).alias("created_ats"),
        F.size("_r").cast("long").alias("messages"))


def mention_return_join(spark: SparkSession, root: str) -> DataFrame:
    """Distinct tagged messages per ticker and UTC day beside that day's log
    return.

    A symbol's returns depend only on its own closes, so the closes are
    semi-joined to the mentioned symbols (one row per ticker) before the
    per-symbol window: only mentioned symbols' series are ordered and
    joined, however large the price table is."""
    day = message_day(F.col("created_at"))
    uniq = dedupe_messages(spark, root, ["id", "created_at", "ticker"]).where(F.col("ticker").isNotNull())
    per_day = (uniq.select(F.substring("ticker", 2, 1 << 20).alias("symbol"), day.alias("trade_date"), "id")
                   .where(F.col("trade_date").isNotNull())
                   .groupBy("symbol", "trade_date").agg(F.count_distinct("id").alias("messages")))
    # Rolling the day counts up keeps them in use, so this side stays the
    # same plan as ``per_day`` and reuses its shuffle (a bare distinct of
    # the symbols would be planned, and the messages parsed, again).
    mentioned = (per_day.groupBy("symbol").agg(F.sum("messages").alias("_m"))
                        .where(F.col("_m") > 0).select("symbol"))
    closes = daily_closes(spark, root).join(mentioned, "symbol", "left_semi")
    returns = series.log_returns(closes).select("symbol", "trade_date", "log_return")
    return per_day.join(returns, ["symbol", "trade_date"], "inner").select(
        "symbol", "trade_date", "messages", "log_return")


def mention_return_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker, whether busier message days come before larger moves: the
    number of trading days with tagged messages and the Pearson correlation
    between a day's distinct tagged messages and the log return from that
    day's close to the next trading close (NULL below two days or when
    either side is constant). One aggregate over the mention/return join."""
    pairs = mention_return_join(spark, root)
    return pairs.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("days"), safe_corr(F.col("messages"), F.col("log_return")).alias("correlation"))
