"""Research notes and analysis reports: validation, ID assignment, listing and citations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    expr,
    isnull,
    lit,
    posexplode,
    to_json,
    when,
)

from tickerloom.functions.json_text import is_json, json_string, json_strings, keep_if
from tickerloom.functions.text import clean_symbol, null_to_empty, strip
from tickerloom.operators.joins import salted_join
from tickerloom.operators.ranking import first_per_key, number_rows, top_n
from tickerloom.scratch import materialize


def draft_notes(requests: DataFrame) -> DataFrame:
    """Convert `save_note` requests to draft notes without IDs, setting `reason` on invalid rows."""
    drafts = requests.filter("request_type = 'save_note'").select(
        "request_id",
        "email",
        null_to_empty(clean_symbol("symbol")).alias("ticker"),
        null_to_empty(strip("note_text")).alias("note_text"),
        expr("IF(surface = 'web', 'human', 'agent') AS author"),
        col("requested_at").alias("created_at"),
    )
    rejection_reason = when(col("note_text") == "", "blank_text").when(
        expr("author = 'human' AND ticker = ''"), "blank_ticker"
    )
    return drafts.withColumn("reason", rejection_reason)


def normalize_citations(text: Column) -> Column:
    """Normalise citations to JSON.

    Null or empty input becomes `[]`, valid JSON is unchanged, and any other text is wrapped in a
    single-element array.
    """
    return (
        when(null_to_empty(text) == "", "[]")
        .when(is_json(text), text)
        .otherwise(to_json(array(text)))
    )


def decode_citations(text: Column) -> Column:
    """Decode double-encoded JSON citations, leaving other values unchanged."""
    return coalesce(keep_if(json_string(text), is_json), text)


def draft_reports(requests: DataFrame, owner: str, model_name: str) -> DataFrame:
    """Convert `save_report` requests to drafts without IDs, setting `reason` on invalid rows.

    Reports belong to the configured owner. The email that the agent passes is not trusted.
    """
    rejection_reason = (
        when(isnull("symbol"), "no_ticker")
        .when(isnull("question"), "no_question")
        .when(isnull("answer"), "no_answer")
    )
    return requests.filter("request_type = 'save_report'").select(
        "request_id",
        lit(owner).alias("email"),
        clean_symbol("symbol").alias("ticker"),
        "question",
        "answer",
        normalize_citations(col("citations")).alias("citations"),
        lit(model_name).alias("model_name"),
        col("requested_at").alias("created_at"),
        rejection_reason.alias("reason"),
    )


def accepted(drafts: DataFrame) -> DataFrame:
    """Return the valid drafts, deduplicated by `request_id`."""
    return drafts.filter("reason IS NULL").drop("reason").dropDuplicates(["request_id"])


def assign_ids(drafts: DataFrame, id_column: str, last_id: int) -> DataFrame:
    """Assign sequential IDs to the drafts in request order, starting at `last_id` + 1."""
    numbered = number_rows(drafts, [], ["created_at", "request_id"], id_column)
    return numbered.withColumn(id_column, col(id_column) + last_id)


def deleted_notes(
    notes: DataFrame, requests: DataFrame, retractions: DataFrame
) -> DataFrame:
    """Return the `note_id` of each note that its owner deleted or retracted after its creation.

    A note's `request_id` identifies the request that saved it; notes without one predate all
    requests. A retraction is ordered after all requests with the same timestamp. Only the latest
    deletion or retraction of a note is considered.
    """
    latest_deletions = (
        requests.filter("request_type = 'delete_note'")
        .groupBy("email", "note_id")
        .agg(expr("max(struct(requested_at AS created_at, request_id)) AS last_call"))
    )
    retracted = retractions.groupBy(
        "email", col("saved_request_id").alias("request_id")
    ).agg(F.max("requested_at").alias("last_call"))
    by_id = notes.join(latest_deletions, ["email", "note_id"]).filter(
        "request_id IS NULL OR last_call > struct(created_at, request_id)"
    )
    by_request = notes.join(retracted, ["email", "request_id"]).filter(
        "last_call >= created_at"
    )
    return by_id.select("note_id").union(by_request.select("note_id"))


def list_reports(reports: DataFrame, limit: int = 25) -> DataFrame:
    """Return each user's latest reports, ranked, with double-encoded citations decoded."""
    latest_reports = top_n(reports, ["email"], [desc("created_at"), "report_id"], limit)
    return latest_reports.withColumn("citations", decode_citations(col("citations")))


def citation_sources(reports: DataFrame, articles: DataFrame) -> DataFrame:
    """Left-join citations to stored articles by URL. Unknown sources get null article columns."""
    citation_array = json_strings(col("decoded"))
    cited = materialize(
        reports.withColumn("decoded", decode_citations(col("citations")))
        .select(
            "report_id",
            "ticker",
            posexplode(citation_array).alias("position", "citation"),
        )
        .filter("citation IS NOT NULL")
    )
    articles_with_url = articles.filter("article_url != ''").selectExpr(
        "article_url AS citation",
        "id AS article_id",
        "publisher_name",
        "ticker AS article_ticker",
    )
    sources = first_per_key(articles_with_url, ["citation"], ["article_id"])
    return salted_join(
        cited, sources, ["citation"], spread_by="report_id", how="left"
    ).selectExpr(
        "report_id",
        "position",
        "citation",
        "article_id",
        "publisher_name",
        "ticker = article_ticker AS same_ticker",
    )
