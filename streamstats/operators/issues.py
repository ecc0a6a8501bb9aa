"""Landed issue-listing responses turned into typed, keyed issue records.

A *page row* is a status-200 response whose body is exactly one JSON array;
each element is an issue candidate at a 0-based position. A *valid issue* has
``url``, ``html_url``, ``title`` and ``state`` strings, a 32-bit integer
``number``, ``created_at`` and ``updated_at`` ISO instants
(``YYYY-MM-DDTHH:MM:SS[.fraction]Z``), a ``user`` object with ``url``,
``html_url`` and ``login`` strings and a 32-bit integer ``id``, and a
``pull_request`` that is absent, null, or an object with ``url`` and
``html_url`` strings. Everything else in an issue is ignored.

The cursor rules of the incremental source are expressed over page rows and
issue versions: high-water marks, the next fetch position, and a replay of the
cursor through a repository's whole fetch history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamstats.functions import json as J
from streamstats.functions.times import iso_millis
from streamstats.operators.ranking import ordered_positions, running_max
from streamstats.operators.rows import keep_where

PAGE_COLUMNS = ["fetch_id", "owner", "repository", "since", "page", "fetched_at"]
REPOSITORY = ["owner", "repository"]
ISSUE_KEY = ["owner", "repository", "number"]
MAX_BATCH = 100


def check_batch_size(batch_size: int) -> int:
    """Page size option: an integer from 1 to 100."""
    if isinstance(batch_size, bool) or not isinstance(batch_size, int) or not 1 <= batch_size <= MAX_BATCH:
        raise ValueError(f"batch size must be an integer from 1 to {MAX_BATCH}, got {batch_size!r}")
    return batch_size


def check_since(since: str | dt.datetime) -> dt.datetime:
    """Since option: an ISO-8601 instant (``2017-04-26T01:23:45Z``), returned as an aware UTC datetime."""
    if isinstance(since, dt.datetime):
        return since if since.tzinfo else since.replace(tzinfo=dt.timezone.utc)
    try:
        parsed = dt.datetime.fromisoformat(str(since).replace("Z", "+00:00"))
    except ValueError as err:
        raise ValueError(f"since must be an ISO-8601 instant, got {since!r}") from err
    if parsed.tzinfo is None or "T" not in str(since):
        raise ValueError(f"since must be an ISO-8601 instant with a time and zone, got {since!r}")
    return parsed.astimezone(dt.timezone.utc)


def page_rows(pages: DataFrame) -> DataFrame:
    """Status-200 responses whose body is exactly one JSON array, with ``items`` and ``n_items``."""
    body = J.parse_exact(F.col("body"), "[")
    ok = pages.where(F.col("status") == 200).select(*PAGE_COLUMNS, body.try_cast("array<variant>").alias("_items"))
    return keep_where(ok, F.col("_items").isNotNull(),
                      [*PAGE_COLUMNS, F.col("_items").alias("items"), F.size("_items").alias("n_items")])


def explode_pages(pages: DataFrame) -> DataFrame:
    """One row per element of every page row, in listing order: ``position`` and ``element``."""
    rows = page_rows(pages)
    return rows.select(*PAGE_COLUMNS, "n_items", F.posexplode("items").alias("position", "element")).withColumn(
        "position", F.col("position").cast("int")
    )


def _string(e: Column, path: str) -> Column:
    return J.is_kind(J.field(e, path), "string")


def _instant(e: Column, path: str) -> Column:
    return iso_millis(J.as_text(J.field(e, path))).isNotNull() & _string(e, path)


def _rules(e: Column) -> list[tuple[Column, str]]:
    pr = J.field(e, "$.pull_request")
    pr_ok = pr.isNull() | J.is_kind(pr, "null") | (
        J.is_kind(pr, "object") & _string(e, "$.pull_request.url") & _string(e, "$.pull_request.html_url")
    )
    return [
        (J.is_kind(e, "object"), "issue is not a JSON object"),
        (_string(e, "$.url"), "url missing or not a string"),
        (_string(e, "$.html_url"), "html_url missing or not a string"),
        (_string(e, "$.title"), "title missing or not a string"),
        (_string(e, "$.state"), "state missing or not a string"),
        (J.is_int32(J.field(e, "$.number")), "number missing or not a 32-bit integer"),
        (_instant(e, "$.created_at"), "created_at missing or not an ISO instant"),
        (_instant(e, "$.updated_at"), "updated_at missing or not an ISO instant"),
        (J.is_kind(J.field(e, "$.user"), "object"), "user missing or not an object"),
        (_string(e, "$.user.url"), "user.url missing or not a string"),
        (_string(e, "$.user.html_url"), "user.html_url missing or not a string"),
        (_string(e, "$.user.login"), "user.login missing or not a string"),
        (J.is_int32(J.field(e, "$.user.id")), "user.id missing or not a 32-bit integer"),
        (pr_ok, "pull_request is neither absent, null, nor an object with url and html_url"),
    ]


def invalid_reason(element: Column) -> Column:
    """The first rule a candidate issue breaks, or null when it is valid."""
    return F.coalesce(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(msg)) for ok, msg in _rules(element)])


def validate_issues(pages: DataFrame) -> DataFrame:
    """Every element of every page row with ``valid`` and ``reason``."""
    elements = explode_pages(pages)
    checked = elements.withColumn("reason", invalid_reason(F.col("element")))
    return checked.withColumn("valid", F.col("reason").isNull())


def issue_fields(e: Column) -> list[Column]:
    """Typed columns of a valid issue element."""
    pr_object = J.is_kind(J.field(e, "$.pull_request"), "object")
    return [
        F.try_variant_get(e, "$.number", "int").alias("number"),
        F.try_variant_get(e, "$.url", "string").alias("url"),
        F.try_variant_get(e, "$.html_url", "string").alias("html_url"),
        F.try_variant_get(e, "$.title", "string").alias("title"),
        F.try_variant_get(e, "$.state", "string").alias("state"),
        iso_millis(F.try_variant_get(e, "$.created_at", "string")).alias("created_ms"),
        iso_millis(F.try_variant_get(e, "$.updated_at", "string")).alias("updated_ms"),
        F.try_variant_get(e, "$.user.url", "string").alias("user_url"),
        F.try_variant_get(e, "$.user.id", "int").alias("user_id"),
        F.try_variant_get(e, "$.user.login", "string").alias("user_login"),
        pr_object.alias("is_pull_request"),
        F.when(pr_object, F.try_variant_get(e, "$.pull_request.url", "string")).alias("pr_url"),
        F.when(pr_object, F.try_variant_get(e, "$.pull_request.html_url", "string")).alias("pr_html_url"),
    ]


def valid_issues(pages: DataFrame) -> DataFrame:
    """Valid issue elements with their page columns, position and typed fields."""
    checked = validate_issues(pages).where(F.col("valid"))
    typed = checked.select(*PAGE_COLUMNS, "n_items", "position", *issue_fields(F.col("element")))
    return typed.withColumn("updated_at", F.timestamp_millis("updated_ms"))


def epoch_millis(pages: DataFrame) -> DataFrame:
    """Creation and update instants of every object element as epoch milliseconds."""
    elements = explode_pages(pages).where(J.is_kind(F.col("element"), "object"))
    created = iso_millis(J.as_text(J.field(F.col("element"), "$.created_at")))
    updated = iso_millis(J.as_text(J.field(F.col("element"), "$.updated_at")))
    created = F.when(J.is_kind(J.field(F.col("element"), "$.created_at"), "string"), created)
    updated = F.when(J.is_kind(J.field(F.col("element"), "$.updated_at"), "string"), updated)
    return elements.select("fetch_id", "position", created.alias("created_ms"), updated.alias("updated_ms"))


def resume_positions(pages: DataFrame) -> DataFrame:
    """Each valid issue's resume position: the later of its update time and the request's since."""
    issues = valid_issues(pages)
    return issues.select("fetch_id", "position", "updated_at", F.greatest("updated_at", "since").alias("resume_at"))


def _latest_version_order() -> list[str]:
    return ["updated_ms", "fetched_at", "fetch_id", "position"]


def issue_versions(pages: DataFrame) -> DataFrame:
    """One row per distinct (owner, repository, number, updated_at) among valid issues.

    Equal versions seen in several fetches collapse to the copy from the latest
    fetch; the choice is a partial ``max`` over a struct.
    """
    issues = valid_issues(pages)
    fields = ["url", "html_url", "title", "state", "created_ms", "user_url", "user_id", "user_login",
              "is_pull_request", "pr_url", "pr_html_url"]
    best = F.max(F.struct("fetched_at", "fetch_id", "position", *fields)).alias("_v")
    versions = issues.groupBy(*ISSUE_KEY, "updated_ms").agg(best)
    return versions.select(*ISSUE_KEY, "updated_ms", *[F.col(f"_v.{f}").alias(f) for f in fields])


def versions_since(pages: DataFrame, since: str | dt.datetime) -> DataFrame:
    """Issue versions updated at or after ``since``."""
    bound = check_since(since)
    versions = valid_issues(pages).select(*ISSUE_KEY, "updated_at").distinct()
    return versions.where(F.col("updated_at") >= F.lit(bound))


def latest_versions(pages: DataFrame) -> DataFrame:
    """The newest valid version of each issue: latest update, then latest fetch, then higher position."""
    issues = valid_issues(pages)
    order = _latest_version_order()
    rest = ["title", "state", "user_login", "is_pull_request"]
    best = issues.groupBy(*ISSUE_KEY).agg(F.max(F.struct(*order, *rest)).alias("_v"))
    return best.select(
        *ISSUE_KEY,
        F.timestamp_millis("_v.updated_ms").alias("updated_at"),
        *[F.col(f"_v.{c}").alias(c) for c in rest],
    )


def daily_activity(pages: DataFrame) -> DataFrame:
    """Per repository and UTC day of update: distinct issues and pull requests
    updated that day, counted over the valid issue versions seen in responses."""
    versions = valid_issues(pages).select(*ISSUE_KEY, "updated_ms", "is_pull_request").distinct()
    days = versions.withColumn("day", F.to_date(F.timestamp_millis("updated_ms")))
    return days.groupBy(*REPOSITORY, "day").agg(
        F.count_distinct(F.when(~F.col("is_pull_request"), F.col("number"))).alias("issues_updated"),
        F.count_distinct(F.when(F.col("is_pull_request"), F.col("number"))).alias("pull_requests_updated"),
    )


def paginate(pages: DataFrame, batch_size: int = MAX_BATCH) -> DataFrame:
    """Each repository's current issues in (updated_at, number) order, laid out
    in 1-based pages of ``batch_size`` with 1-based slots."""
    size = check_batch_size(batch_size)
    current = valid_issues(pages).groupBy(*ISSUE_KEY).agg(F.max("updated_ms").alias("updated_ms"))
    ranked = ordered_positions(current, REPOSITORY, ["updated_ms", "number"])
    return ranked.select(
        *ISSUE_KEY,
        F.timestamp_millis("updated_ms").alias("updated_at"),
        (F.floor(F.col("k") / size) + 1).cast("int").alias("page"),
        (F.pmod(F.col("k"), F.lit(size)) + 1).cast("int").alias("slot"),
    )


def high_water(pages: DataFrame, since: str | dt.datetime) -> DataFrame:
    """Per repository seen in any response: the later of ``since`` and its newest valid update."""
    bound = F.lit(check_since(since))
    repos = pages.select(*REPOSITORY).distinct()
    newest = valid_issues(pages).groupBy(*REPOSITORY).agg(F.max("updated_at").alias("_newest"))
    joined = repos.join(newest, REPOSITORY, "left")
    return joined.select(*REPOSITORY, F.coalesce(F.greatest(F.col("_newest"), bound), bound).alias("updated_at"))


def _page_summaries(pages: DataFrame) -> DataFrame:
    """Page rows with their element count and greatest valid update (null if none)."""
    rows = page_rows(pages).select(*PAGE_COLUMNS, "n_items")
    newest = valid_issues(pages).groupBy("fetch_id").agg(F.max("updated_at").alias("newest"))
    return rows.join(newest, "fetch_id", "left")


def next_cursors(pages: DataFrame, batch_size: int = MAX_BATCH) -> DataFrame:
    """Next fetch position per repository, from its latest page row.

    A full page (``batch_size`` elements) keeps ``since`` and moves to the next
    page; otherwise the page resets to 1 and ``since`` moves one second past the
    newest valid update, or stays when the page held none.
    """
    size = check_batch_size(batch_size)
    summaries = _page_summaries(pages)
    last = summaries.groupBy(*REPOSITORY).agg(
        F.max(F.struct("fetched_at", "fetch_id", "since", "page", "n_items", "newest")).alias("_l")
    )
    full = F.col("_l.n_items") == size
    return last.select(
        *REPOSITORY,
        F.when(full, F.col("_l.since"))
        .otherwise(F.coalesce(F.col("_l.newest") + F.expr("INTERVAL 1 SECOND"), F.col("_l.since")))
        .alias("since"),
        F.when(full, F.col("_l.page") + 1).otherwise(F.lit(1)).cast("int").alias("next_page"),
    )


def replay_cursors(pages: DataFrame, start: str | dt.datetime, batch_size: int = MAX_BATCH) -> DataFrame:
    """The cursor after every response of each repository, replayed in (fetched_at, fetch_id) order.

    The cursor starts at (``start``, page 1). A failed response, or a body that is no
    array, leaves it as it is. A full page adds one to the page; any other page, even an
    empty one, resets it to 1 and moves ``since`` one second past the newest valid update
    of the latest page so far that has any. Fetch order is a dense position from a range-
    partitioned sort, and what is carried along it is taken block-wise, so a repository
    with most of the responses still spreads over many tasks.
    """
    size = check_batch_size(batch_size)
    summaries = _page_summaries(pages).select("fetch_id", "n_items", "newest")
    responses = pages.select("fetch_id", *REPOSITORY, "fetched_at").join(summaries, "fetch_id", "left")
    rows = ordered_positions(responses, REPOSITORY, ["fetched_at", "fetch_id"], name="_i")
    newest = F.when(F.col("newest").isNotNull(), F.struct("_i", "newest"))
    carried = running_max(rows, REPOSITORY, "_i", {"_known": newest}, sums={"_full": (F.col("n_items") == size).cast("int")})
    reset = F.when(F.col("n_items") != size, F.struct("_i", F.col("_known.newest").alias("newest"), F.col("_full").alias("full")))
    steps = running_max(carried, REPOSITORY, "_i", {"_reset": reset})
    return steps.select(
        "fetch_id",
        *REPOSITORY,
        F.coalesce(F.col("_reset.newest") + F.expr("INTERVAL 1 SECOND"), F.lit(check_since(start))).alias("since"),
        (F.col("_full") - F.coalesce(F.col("_reset.full"), F.lit(0)) + 1).cast("int").alias("next_page"),
    )


def rate_limit_waits(pages: DataFrame) -> DataFrame:
    """Pause owed after each response from its rate-limit headers.

    With ``remaining`` calls left (0 to 10) and ``delta`` whole seconds until the
    reset: wait ``delta`` when none remain, else ``ceil(delta / remaining)``;
    never below zero.
    """
    remaining_text = F.try_element_at(F.col("headers"), F.lit("X-RateLimit-Remaining"))
    reset_text = F.try_element_at(F.col("headers"), F.lit("X-RateLimit-Reset"))
    integer = r"^[0-9]+\z"
    usable = pages.where(remaining_text.rlike(integer) & reset_text.rlike(integer))
    remaining = remaining_text.try_cast("long")
    reset_micros = reset_text.try_cast("long") * F.lit(1_000_000)
    gap = reset_micros - F.unix_micros("fetched_at")
    delta = F.floor(gap / F.lit(1_000_000))
    wait = F.when(remaining == 0, delta).otherwise(F.ceil(delta / remaining))
    shaped = usable.select("fetch_id", "status", remaining.alias("remaining"), F.greatest(wait, F.lit(0)).alias("wait_s"))
    shaped = shaped.where(F.col("remaining").between(0, 10))
    return shaped.select("fetch_id", "status", F.col("remaining").cast("int").alias("remaining"),
                         F.col("wait_s").cast("long").alias("wait_s"))


# Envelope schemas of issue records: the key is (owner, repository, number);
# the value holds the issue with its author and optional pull request.
ISSUE_KEY_SCHEMA = {
    "type": "struct",
    "fields": [
        {"type": "string", "optional": False, "field": "owner"},
        {"type": "string", "optional": False, "field": "repository"},
        {"type": "int32", "optional": False, "field": "number"},
    ],
    "optional": False,
    "name": "issue_key",
    "version": 1,
}
ISSUE_VALUE_SCHEMA = {
    "type": "struct",
    "fields": [
        {"type": "string", "optional": False, "field": "url"},
        {"type": "string", "optional": False, "field": "title"},
        {"type": "int64", "optional": False, "field": "created_at"},
        {"type": "int64", "optional": False, "field": "updated_at"},
        {"type": "int32", "optional": False, "field": "number"},
        {"type": "string", "optional": False, "field": "state"},
        {
            "type": "struct",
            "fields": [
                {"type": "string", "optional": False, "field": "url"},
                {"type": "int32", "optional": False, "field": "id"},
                {"type": "string", "optional": False, "field": "login"},
            ],
            "optional": False,
            "name": "user",
            "version": 1,
            "field": "user",
        },
        {
            "type": "struct",
            "fields": [
                {"type": "string", "optional": False, "field": "url"},
                {"type": "string", "optional": False, "field": "html_url"},
            ],
            "optional": True,
            "name": "pr",
            "version": 1,
            "field": "pull_request",
        },
    ],
    "optional": False,
    "name": "issue",
    "version": 1,
}


def issue_key(versions: DataFrame) -> Column:
    """Key struct of an issue record."""
    return F.struct("owner", "repository", "number")


def issue_value(versions: DataFrame) -> Column:
    """Value struct of an issue record; the issue's html_url is not part of it."""
    pr = F.when(F.col("is_pull_request"), F.struct(F.col("pr_url").alias("url"), F.col("pr_html_url").alias("html_url")))
    return F.struct(
        "url",
        "title",
        F.col("created_ms").alias("created_at"),
        F.col("updated_ms").alias("updated_at"),
        "number",
        "state",
        F.struct(F.col("user_url").alias("url"), F.col("user_id").alias("id"), F.col("user_login").alias("login")).alias("user"),
        pr.alias("pull_request"),
    )


def wrap_issue_records(versions: DataFrame) -> DataFrame:
    """Issue versions with enveloped ``key`` and ``value`` texts for a JSON topic."""
    from streamstats.operators.envelopes import wrap

    return versions.select(
        "owner",
        "repository",
        "number",
        F.col("updated_ms").alias("updated_at"),
        wrap(issue_key(versions), ISSUE_KEY_SCHEMA).alias("key"),
        wrap(issue_value(versions), ISSUE_VALUE_SCHEMA).alias("value"),
    )


def dead_pages(pages: DataFrame) -> DataFrame:
    """Responses that yield no issues: non-200 statuses and bodies that are not one JSON array."""
    pages = pages.withColumn("_body_ok", J.parse_exact(F.col("body"), "[").isNotNull())
    body_ok = F.col("_body_ok")
    reason = F.when(F.col("status") != 200, F.concat(F.lit("status "), F.col("status").cast("string"))).when(
        ~body_ok, F.lit("body is not a JSON array")
    )
    return pages.select("fetch_id", "owner", "repository", "status", reason.alias("reason"), "body").where(F.col("reason").isNotNull())


def state_periods(pages: DataFrame) -> DataFrame:
    """Each issue's open and closed periods, from its fetched versions in update order."""
    versions = issue_versions(pages).select(*ISSUE_KEY, "updated_ms", "state")
    history = Window.partitionBy(*ISSUE_KEY).orderBy("updated_ms")
    starts = versions.withColumn("_before", F.lag("state").over(history)).where("_before IS NULL OR _before != state")
    ended = F.timestamp_millis(F.lead("updated_ms").over(history)).alias("ended_at")
    return starts.select(*ISSUE_KEY, F.timestamp_millis("updated_ms").alias("started_at"), ended, "state")


def daily_backlog(pages: DataFrame) -> DataFrame:
    """Per repository and day on which issues opened or closed: how many did, and how many are open at its end.

    An issue opens at the earliest instant that any of its versions names, and changes between
    open and closed with the first version that says so."""
    versions = valid_issues(pages).groupBy(*ISSUE_KEY, "updated_ms").agg(
        F.max(F.struct("fetched_at", "fetch_id", "position", "state")).alias("_v"), F.min("created_ms").alias("created_ms"))
    history = Window.partitionBy(*ISSUE_KEY).orderBy("updated_ms")
    closed = F.col("_v.state") == "closed"
    shown = versions.select(*ISSUE_KEY, "updated_ms", F.least("created_ms", "updated_ms").alias("_from"), closed.alias("_closed"),
                            F.lag(closed, 1, False).over(history).alias("_was"))
    begun = shown.groupBy(*ISSUE_KEY).agg(F.min("_from").alias("at")).select(*REPOSITORY, "at", F.lit(False).alias("_closed"))
    changed = shown.where("_closed != _was").select(*REPOSITORY, F.col("updated_ms").alias("at"), "_closed")
    days = begun.unionByName(changed).groupBy(*REPOSITORY, F.to_date(F.timestamp_millis("at")).alias("day")).agg(
        F.count_if(~F.col("_closed")).alias("opened"), F.count_if("_closed").alias("closed"))
    so_far = Window.partitionBy(*REPOSITORY).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("open_issues", F.sum(F.col("opened") - F.col("closed")).over(so_far))


def page_dead_letters(pages: DataFrame) -> DataFrame:
    """Failed responses (no position) and invalid issues, each with its content and a reason."""
    failed = dead_pages(pages).select(
        "fetch_id", F.lit(None).cast("int").alias("position"), "owner", "repository", "status", "reason", F.col("body").alias("content"))
    invalid = validate_issues(pages).where(~F.col("valid")).select(
        "fetch_id", "position", "owner", "repository", F.lit(200).alias("status"), "reason", F.to_json("element").alias("content"))
    return failed.unionByName(invalid)
