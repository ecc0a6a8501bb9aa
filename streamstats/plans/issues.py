"""Jobs over landed issue-listing responses (``issue_pages``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamstats.operators import issues
from streamstats.session import configure, run_dir
from streamstats.sinks.outputs import read_outputs, write_split
from streamstats.sources.tables import read_table
from streamstats.streaming.issue_source import IssueSource, ingest_issue_pages

TABLE = "issue_pages"
DEFAULT_START = "2026-05-04T00:00:00Z"


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, TABLE, parse_heavy=True)


def issue_page_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listed element, in listing order, with its JSON text."""
    elements = issues.explode_pages(_pages(spark, data_dir))
    return elements.select("fetch_id", "position", F.to_json("element").alias("element"))


def issue_parse_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listed element flagged valid or not, with the reason."""
    checked = issues.validate_issues(_pages(spark, data_dir))
    flagged = checked.select("fetch_id", "position", "valid", "reason", F.to_json("element").alias("element"))
    folder = write_split(flagged, ~F.col("valid"), run_dir(spark, "issue_parse_validate"))
    return read_outputs(spark, folder).select("fetch_id", "position", "valid", "reason")


def iso_to_epoch_millis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creation and update instants of listed issues as epoch milliseconds."""
    return issues.epoch_millis(_pages(spark, data_dir))


def cursor_clamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fetched issue's resume position."""
    return issues.resume_positions(_pages(spark, data_dir))


def issue_since_filter(spark: SparkSession, data_dir: str, since: str | dt.datetime = "2026-05-05T00:00:00Z") -> DataFrame:
    """Issue versions updated at or after ``since``."""
    return issues.versions_since(_pages(spark, data_dir), since)


def issue_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest known version of each issue."""
    return issues.latest_versions(_pages(spark, data_dir))


def repository_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issues and pull requests updated per repository and day."""
    return issues.daily_activity(_pages(spark, data_dir))


def issue_pagination(spark: SparkSession, data_dir: str, batch_size: int = 100) -> DataFrame:
    """Current issues laid out in update order into numbered pages."""
    return issues.paginate(_pages(spark, data_dir), batch_size)


def issue_high_water(spark: SparkSession, data_dir: str, since: str | dt.datetime = DEFAULT_START) -> DataFrame:
    """Each repository's high-water mark."""
    return issues.high_water(_pages(spark, data_dir), since)


def issue_next_cursor(spark: SparkSession, data_dir: str, batch_size: int = 100) -> DataFrame:
    """Each repository's next fetch position from its last response."""
    return issues.next_cursors(_pages(spark, data_dir), batch_size)


def issue_cursor_replay(spark: SparkSession, data_dir: str, batch_size: int = 100,
                        start: str | dt.datetime = DEFAULT_START) -> DataFrame:
    """The cursor after every recorded response of each repository."""
    return issues.replay_cursors(_pages(spark, data_dir), start, batch_size)


def issue_rate_limit_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pause owed after each response, from its rate-limit headers."""
    return issues.rate_limit_waits(_pages(spark, data_dir))


def issue_source_ingest(spark: SparkSession, data_dir: str, since: str | dt.datetime = DEFAULT_START,
                        batch_size: int = 100) -> DataFrame:
    """Typed, keyed issue records from landed pages, loaded incrementally with a
    per-repository cursor and dead letters; returns the published records."""
    configure(spark)
    result = ingest_issue_pages(spark, data_dir, since=since, batch_size=batch_size)
    return result.records.select(
        "owner", "repository", "number", "updated_at", "url", "title", "state", F.col("created_ms").alias("created_at"),
        "user_url", "user_id", "user_login", "pr_url", "pr_html_url",
    )


def issue_source_resume(spark: SparkSession, data_dir: str, boundary: str = "2026-05-05T00:00:00Z",
                        since: str = "2025-05-05T00:00:00Z") -> DataFrame:
    """Two loads, of the responses before and after ``boundary``; the versions that only the second delivers."""
    source = IssueSource(run_dir(spark, "issue_resume"), since, resume=True)
    pages = _pages(spark, data_dir)
    early = F.coalesce(F.col("fetched_at") < F.lit(issues.check_since(boundary)), F.lit(False))
    source.load(pages.where(early), 0)
    source.load(pages.where(~early), 1)
    return source.records.read_batch(spark, 1).select(
        "owner", "repository", "number", F.timestamp_millis("updated_at").alias("updated_at"), "resumed_from")


def envelope_wrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issue record keys and values wrapped in schema envelopes."""
    versions = issues.issue_versions(_pages(spark, data_dir))
    return issues.wrap_issue_records(versions)


def issue_state_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each issue was open and closed, to measure time to close and find reopened ones."""
    return issues.state_periods(_pages(spark, data_dir))


def issue_page_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed responses and invalid issues with reasons, to be repaired and fetched again."""
    return issues.page_dead_letters(_pages(spark, data_dir))


def repository_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issues opened and closed per repository and day, and how many are open at its end."""
    return issues.daily_backlog(_pages(spark, data_dir))
