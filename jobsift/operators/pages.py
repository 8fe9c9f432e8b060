"""Job pages: parse each captured page once, then extract the crawl's fields.

A page is parsed by one Arrow-batched call, which returns a struct of just the
fields that a job asks for (title, description container, company, info
sections, description items). All later steps are built-in expressions on that
struct, in the stage that reads the page: nothing of it is shuffled.

A page fails with ``no_description`` when it has no description container
(the first ``div`` whose class contains ``job-description``), and with
``bad_item`` when one of its description items lacks a heading or content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsift.functions.html import JOB_BOARD, PAIR, PageLayout, job_page_udf, listing_page_udf
from jobsift.functions.sections import parse_sections, render_sections, section_keys, sections_to_map
from jobsift.functions.text import decode_body
from jobsift.sources.captures import one_of_each, spread


#: The fields of a page that its record is made from.
RECORD_FIELDS = ("failure", "company", "info", "items")


def parse_pages(
    detail: DataFrame, fields: tuple[str, ...], layout: PageLayout = JOB_BOARD, keep: tuple[str, ...] = ("capture_id", "url")
) -> DataFrame:
    """The columns ``keep`` and ``page``, which holds the wanted fields, for every status-200 row of ``detail``."""
    parse = job_page_udf(layout, fields)
    good = spread(detail.where(F.col("status") == 200).select(*keep, "headers", "body"))
    return good.select(*keep, parse(decode_body(F.col("body"), F.col("headers"))).alias("page"))


def parsed_job_pages(detail: DataFrame, *fields: str, layout: PageLayout = JOB_BOARD) -> DataFrame:
    """(capture_id, url, page) for every distinct status-200 capture; ``page`` holds these fields."""
    return parse_pages(one_of_each(detail), fields, layout)


def page_pairs(page: Column, layout: PageLayout = JOB_BOARD) -> Column:
    """Company, then info sections, then description items, as ordered pairs."""
    company = F.when(
        page["company"].isNotNull(),
        F.array(F.struct(F.lit(layout.company_key).alias("key"), page["company"].alias("value"))),
    ).otherwise(F.array().cast(T.ArrayType(PAIR)))
    return F.concat(company, page["info"], page["items"])


def with_record(df: DataFrame, layout: PageLayout = JOB_BOARD, page: str = "page", out: str = "record") -> DataFrame:
    """Add the stored record: the page's pairs through the sectioned-text round trip.

    The split pairs are a column of their own, so the fold's per-key lookups
    read that column instead of splitting the text again for every key.
    """
    split = parse_sections(render_sections(page_pairs(F.col(page), layout)))
    return df.withColumn("_pairs", split).withColumn(out, sections_to_map(F.col("_pairs"))).drop("_pairs")


def page_outcomes(parsed: DataFrame, layout: PageLayout = JOB_BOARD) -> DataFrame:
    """(capture_id, url, failure, record) per page; record NULL on failure."""
    good = F.col("page.failure").isNull()
    with_pairs = parsed.withColumn("_pairs", F.when(good, parse_sections(render_sections(page_pairs(F.col("page"), layout)))))
    return with_pairs.select(
        "capture_id", "url", F.col("page.failure").alias("failure"), F.when(good, sections_to_map(F.col("_pairs"))).alias("record")
    )


def page_failures(detail: DataFrame, layout: PageLayout = JOB_BOARD) -> DataFrame:
    """(capture_id, failure) per distinct page, without building any record."""
    return parsed_job_pages(detail, "failure", layout=layout).select("capture_id", "page.failure")


def require_description(detail: DataFrame) -> DataFrame:
    parsed = parsed_job_pages(detail, "container_class")
    return parsed.where("page.container_class is not null").select("capture_id", "url", "page.container_class")


def extract_description_text(detail: DataFrame) -> DataFrame:
    parsed = parsed_job_pages(detail, "container_text")
    return parsed.where("page.container_text is not null").select("capture_id", F.col("page.container_text").alias("text"))


def element_text(detail: DataFrame) -> DataFrame:
    """Text of every description-content div inside the container, both joins."""
    contents = parsed_job_pages(detail, "contents").select("capture_id", F.posexplode("page.contents").alias("pos", "c"))
    return contents.select("capture_id", F.col("pos").cast("int").alias("pos"), "c.text_lines", "c.text_flat")


def extract_company(detail: DataFrame, layout: PageLayout = JOB_BOARD) -> DataFrame:
    parsed = parsed_job_pages(detail, "company", layout=layout)
    return parsed.where("page.company is not null").select(
        "capture_id", F.lit(layout.company_key).alias("key"), F.col("page.company").alias("value")
    )


def _explode_pairs(df: DataFrame, column: str) -> DataFrame:
    return df.select("capture_id", F.posexplode(column).alias("pos", "p")).select(
        "capture_id", F.col("pos").cast("int").alias("pos"), F.col("p.key").alias("key"), F.col("p.value").alias("value")
    )


def extract_info_fields(detail: DataFrame) -> DataFrame:
    return _explode_pairs(parsed_job_pages(detail, "info"), "page.info")


def extract_description_items(detail: DataFrame) -> DataFrame:
    return _explode_pairs(parsed_job_pages(detail, "failure", "items").where("page.failure is null"), "page.items")


def record_pages(detail: DataFrame, layout: PageLayout = JOB_BOARD) -> DataFrame:
    """Distinct pages that yield a record, with the fields it is made from."""
    return parsed_job_pages(detail, *RECORD_FIELDS, layout=layout).where("page.failure is null")


def rendered_sections(detail: DataFrame, layout: PageLayout = JOB_BOARD) -> DataFrame:
    """(capture_id, n_pairs, text) for every page that yields a record."""
    pairs = page_pairs(F.col("page"), layout)
    return record_pages(detail, layout).select(
        "capture_id", F.size(pairs).cast("int").alias("n_pairs"), render_sections(pairs).alias("text")
    )


def parsed_sections(rendered: DataFrame) -> DataFrame:
    return _explode_pairs(rendered.select("capture_id", parse_sections(F.col("text")).alias("pairs")), "pairs")


def section_maps(rendered: DataFrame) -> DataFrame:
    split = rendered.withColumn("_pairs", parse_sections(F.col("text")))
    return split.select(
        "capture_id", section_keys(F.col("_pairs")).alias("keys"), sections_to_map(F.col("_pairs")).alias("record")
    )


def extract_job_records(detail: DataFrame, layout: PageLayout = JOB_BOARD) -> DataFrame:
    return with_record(record_pages(detail, layout), layout).select("capture_id", "url", "record")


def page_layouts(detail: DataFrame, layout: PageLayout = JOB_BOARD) -> DataFrame:
    """Pages grouped by the class names of their ``div`` elements, with how many of them give a record.

    A layout whose pages all fail tells which selector no longer fits the site.
    ``example_capture_id`` is a page to look at.
    """
    filled = one_of_each(detail).where(F.col("body").isNotNull())
    parsed = parse_pages(filled, ("failure", "div_classes"), layout, keep=("capture_id", "fetched_at"))
    failure = F.col("page.failure")
    return parsed.groupBy(F.col("page.div_classes").alias("layout")).agg(
        F.count("*").alias("n_pages"),
        F.count_if(failure.isNull()).alias("n_records"),
        F.count_if(failure == "no_description").alias("n_no_description"),
        F.count_if(failure == "bad_item").alias("n_bad_item"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.min("capture_id").alias("example_capture_id"),
    )


def _entries(record: Column) -> Column:
    return F.array_sort(F.map_entries(record))


def uncut_records(detail: DataFrame, layout: PageLayout = JOB_BOARD) -> DataFrame:
    """(capture_id, failure, record, old_record) per distinct page.

    ``record`` holds the page's pairs as they are. ``old_record`` is the stored record where
    the round trip through sectioned text changed a key or value, else null.
    """
    good = F.col("page.failure").isNull()
    pairs = F.when(good, page_pairs(F.col("page"), layout))
    parsed = parsed_job_pages(detail, *RECORD_FIELDS, layout=layout).withColumn("_pairs", pairs)
    split = parsed.withColumn("_split", parse_sections(render_sections(F.col("_pairs"))))
    both = split.select(
        "capture_id",
        F.col("page.failure").alias("failure"),
        sections_to_map(F.col("_pairs")).alias("record"),
        sections_to_map(F.col("_split")).alias("old_record"),
    )
    changed = _entries(F.col("record")) != _entries(F.col("old_record"))
    return both.withColumn("old_record", F.when(changed, F.col("old_record")))


def extract_titles(listing: DataFrame, detail: DataFrame, layout: PageLayout = JOB_BOARD) -> DataFrame:
    """Unstripped text of the first title element of every status-200 capture."""

    def titles(df: DataFrame, source: str, parse) -> DataFrame:
        return (
            spread(one_of_each(df).where(F.col("status") == 200).select("capture_id", "headers", "body"))
            .select("capture_id", parse(decode_body(F.col("body"), F.col("headers")))["title"].alias("title"))
            .where(F.col("title").isNotNull())
            .select(F.lit(source).alias("source"), "capture_id", "title")
        )

    parse = listing_page_udf(layout)
    return titles(listing, "listing", parse).unionByName(titles(detail, "detail", parse))
