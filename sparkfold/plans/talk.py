"""Jobs about what is said of tickers over longer times: bursts of talk, what
prices do around them, and promotional campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfold import tables
from sparkfold.functions.cashtags import cashtag_tokens
from sparkfold.functions.dates import message_day, message_time
from sparkfold.functions.numbers import safe_ratio
from sparkfold.functions.text import WHITESPACE_CLASS, tokens
from sparkfold.plans.markets import history_returns, market_dates, numbered_history
from sparkfold.plans.messages import messages
from sparkfold.plans.prices import daily_prices
from sparkfold.sources.messages import parse_messages
from sparkfold.sources.prices import classify_prices

#: Calendar days that a burst is measured against.
BASELINE_DAYS = 28

#: Market dates looked at on each side of an event.
AROUND = 5

# One character of a token.
_IN_TOKEN = "[^" + WHITESPACE_CLASS[1:]


def mention_bursts(spark: SparkSession, root: str, least: int = 5, times: int = 3) -> DataFrame:
    """Days on which at least ``least`` different messages name a ticker, and
    at least ``times`` its daily mean over the 28 calendar days before.

    Days without messages count as 0. The first 28 days of the archive are only
    a baseline. Copies of a message collapse before the shuffle, and ids are
    counted per ticker and day, so the windows hold one row per day."""
    said = parse_messages(tables.load(spark, root, "tweet_archive_lines")).select("ticker", message_day(F.col("created_at")).alias("burst_day"), "id").where("burst_day is not null")
    # Messages without a ticker only matter for the earliest day.
    each = said.groupBy("ticker", "burst_day", F.when(F.col("ticker").isNotNull(), F.col("id")).alias("id")).agg(F.count("*").alias("_copies"))
    daily = each.groupBy("ticker", "burst_day").agg(F.count("id").alias("mentions"))
    first = daily.agg(F.min("burst_day")).scalar()
    number = F.datediff("burst_day", F.lit("1970-01-01"))
    before = Window.partitionBy("ticker").orderBy(number).rangeBetween(-BASELINE_DAYS, -1)
    measured = daily.where("ticker is not null").withColumn("_sum", F.coalesce(F.sum("mentions").over(before), F.lit(0)))
    return (measured.where((F.col("mentions") >= least) & (F.col("mentions") * BASELINE_DAYS >= F.col("_sum") * times) & (F.col("burst_day") >= F.date_add(first, BASELINE_DAYS)))
            .select(F.substring("ticker", 2, 1 << 20).alias("symbol"), "burst_day", "mentions", (F.col("_sum") / F.lit(float(BASELINE_DAYS))).alias("baseline")))


def mention_event_study(spark: SparkSession, root: str) -> DataFrame:
    """Mean returns beyond the market's on the five market dates before and after
    a burst of talk, and on its day: always 11 rows.

    A burst counts on the first market date on or after its day, and only if
    the ticker has a return on all 11 dates. The test statistic is that of the
    mean against 0."""
    history = numbered_history(classify_prices(daily_prices(spark, root)))
    returns = history_returns(history)
    market = returns.groupBy("day").agg(F.avg("log_return").alias("market_return"))
    # Each market date also stands for the days without a market before it.
    dates = market_dates(history.where("traded"))
    since = F.coalesce(F.date_add(F.lag("trade_date").over(Window.partitionBy().orderBy("day")), 1), F.col("trade_date"))
    opens = dates.withColumn("since", since).select(F.col("day").alias("day_0"), F.explode(F.sequence("since", "trade_date")).alias("burst_day"))
    events = mention_bursts(spark, root).join(opens, "burst_day").select("symbol", "day_0").distinct()
    offsets = F.explode(F.sequence(F.lit(-AROUND), F.lit(AROUND)))
    wanted = events.withColumn("offset", offsets).withColumn("day", F.col("day_0") + F.col("offset"))
    seen = (wanted.join(returns, ["symbol", "day"]).join(market, "day")
            .withColumn("_dates", F.count("*").over(Window.partitionBy("symbol", "day_0"))).where(F.col("_dates") == 2 * AROUND + 1)
            .withColumn("abnormal", F.col("log_return") - F.col("market_return")))
    found = seen.groupBy("offset").agg(F.count("*").alias("_n"), F.avg("abnormal").alias("mean_return"), F.stddev_samp("abnormal").alias("_spread"))
    every = spark.range(1).select(offsets.alias("offset")).join(found, "offset", "left")
    so_far = Window.partitionBy().orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    return every.select("offset", F.coalesce("_n", F.lit(0)).cast("bigint").alias("events"), "mean_return", F.sum("mean_return").over(so_far).alias("cumulative_return"),
                        safe_ratio(F.col("mean_return") * F.sqrt("_n"), F.col("_spread")).alias("t_value"))


def message_template(tweet) -> F.Column:
    """The upper-cased words of a text, with each ticker or amount as ``$`` and
    each link as ``/``."""
    plain = F.upper(tweet)
    for sign in ("\\$", "/"):
        # Whole tokens, each looked at once from its first character.
        plain = F.regexp_replace(plain, f"(?<!{_IN_TOKEN}){_IN_TOKEN}*?{sign}{_IN_TOKEN}*+", sign)
    return tokens(plain)


def message_campaigns(spark: SparkSession, root: str, least: int = 10, feed: str | None = None) -> DataFrame:
    """Texts posted again and again with other tickers and links: at least three
    words of their own, ``least`` different messages and two different tickers.

    With ``feed``, all parsed messages of no campaign are written there. Each
    template's ids, users and tickers are made distinct first, which spreads a
    template that a bot posts all day over many tasks."""
    rows = messages(spark, root).withColumn("_words", message_template(F.col("tweet")))
    own = F.size(F.array_remove(F.array_remove("_words", "$"), "/"))
    named = rows.withColumn("template", F.when(own >= 3, F.array_join("_words", " "))).drop("_words")
    tags = F.transform(cashtag_tokens(F.col("tweet")), lambda t: F.struct(F.lit("ticker").alias("kind"), t.alias("value")))
    facts = F.concat(F.array(F.struct(F.lit("id").alias("kind"), F.col("id").cast("string").alias("value")), F.struct(F.lit("user").alias("kind"), F.col("user_id").alias("value"))), tags)
    each = (named.where("template is not null").select("template", message_time(F.col("created_at")).alias("at"), F.inline(facts))
            .groupBy("template", "kind", "value").agg(F.min("at").alias("first_at"), F.max("at").alias("last_at")))
    campaigns = each.groupBy("template").agg(
        F.count_if(F.expr("kind = 'id'")).alias("messages"), F.count_if(F.expr("kind = 'user' and value <> ''")).alias("users"), F.count_if(F.expr("kind = 'ticker'")).alias("tickers"),
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")).where((F.col("messages") >= least) & (F.col("tickers") >= 2))
    if feed:
        named.join(campaigns.select("template"), "template", "left_anti").drop("template").write.mode("overwrite").parquet(feed)
    return campaigns
