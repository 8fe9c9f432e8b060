"""Analytics over current postings: salary, experience, cities, skills, words.

A current posting is the newest stored record of its posting URL (see
``store.current_postings``); its headings are matched in NFC form without
surrounding white space. Free-text salary and experience values are parsed
with built-in regular expressions on lower-cased text whose white-space runs
are collapsed, so the parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.functions.text import WS, collapse_spaces, nfc

# Record headings, in the job board's language with the English alternative.
SALARY_KEYS = ("Mức lương", "Salary")
EXPERIENCE_KEYS = ("Kinh nghiệm", "Experience")
CITY_KEYS = ("Địa điểm", "Location")
DESCRIPTION_KEYS = ("Mô tả công việc", "Job Description")
SKILL_TEXT_KEYS = ("Mô tả công việc", "Yêu cầu ứng viên", "Job Description", "Requirements")

# Salary wording on the job board: a range "a - b", "Trên a" (over a),
# "Tới b" (up to b), in millions of dong ("triệu") or in US dollars, or
# negotiable ("Thỏa thuận").
MILLION_UNIT = "triệu"
USD_UNIT = "usd"
OVER_WORD = "trên"
UP_TO_WORD = "tới"
NEGOTIABLE_WORDS = ("thỏa thuận", "negotiable")

# Experience wording: none required, under one year, n years, over n years.
NO_EXPERIENCE = "không yêu cầu kinh nghiệm"
UNDER_ONE_YEAR = "dưới 1 năm"
YEAR_WORD = "năm"

# Technical skills counted in descriptions and requirements.
SKILLS = (
    "Python", "Java", "SQL", "Spark", "Kafka", "Docker", "Kubernetes", "ReactJS", "Node.js", "Go",
    "AWS", "GCP", "Airflow", "PostgreSQL", "MongoDB", "Redis", "Linux", "C#", ".NET", "Flutter",
    "Scala", "dbt",
)

_NUM = r"(\d+(?:[.,]\d+)*)"


def first_present(record: Column, keys: tuple[str, ...]) -> Column:
    """Value of the first key present in the record (an empty value counts)."""
    return F.coalesce(*[record[k] for k in keys])


def _normalised(text: Column) -> Column:
    return F.lower(collapse_spaces(text))


def _amount(text: Column, pattern: str, group: int) -> Column:
    return F.regexp_replace(F.regexp_extract(text, pattern, group), r"[.,]", "").cast("double")


def parse_salary(t: Column) -> Column:
    """Normalised salary text -> struct<currency, min_amount, max_amount, negotiable>.

    ``t`` must already be lower-cased with white-space runs collapsed (see
    ``with_salary``); it is read by every branch, so it should be a column.
    """
    cases = []
    for currency, unit, scale in (("VND", MILLION_UNIT, 1e6), ("USD", USD_UNIT, 1.0)):
        u = re.escape(unit)
        cases.append((currency, rf"^{_NUM} ?- ?{_NUM} {u}$", scale, (1, 2)))
        cases.append((currency, rf"^{OVER_WORD} {_NUM} {u}$", scale, (1, None)))
        cases.append((currency, rf"^{UP_TO_WORD} {_NUM} {u}$", scale, (None, 1)))
    currency = low = high = None
    for cur, pattern, scale, (lo_group, hi_group) in cases:
        hit = t.rlike(pattern)
        lo_value = F.lit(None).cast("double") if lo_group is None else _amount(t, pattern, lo_group) * scale
        hi_value = F.lit(None).cast("double") if hi_group is None else _amount(t, pattern, hi_group) * scale
        currency = F.when(hit, F.lit(cur)) if currency is None else currency.when(hit, F.lit(cur))
        low = F.when(hit, lo_value) if low is None else low.when(hit, lo_value)
        high = F.when(hit, hi_value) if high is None else high.when(hit, hi_value)
    negotiable = F.coalesce(t.isin(*NEGOTIABLE_WORDS), F.lit(False))
    return F.struct(
        currency.alias("currency"),
        low.cast("double").alias("min_amount"),
        high.cast("double").alias("max_amount"),
        negotiable.alias("negotiable"),
    )


def with_salary(df: DataFrame, text: str, out: str = "s") -> DataFrame:
    """Add ``out``: the parsed salary of column ``text``, normalised once in its own column."""
    return df.withColumn("_t", _normalised(F.col(text))).withColumn(out, parse_salary(F.col("_t"))).drop("_t")


def salary_normalize(postings: DataFrame) -> DataFrame:
    salary_text = first_present(F.col("record"), SALARY_KEYS)
    texts = postings.select("posting_url", salary_text.alias("salary_text"))
    return with_salary(texts, "salary_text").select(
        "posting_url", "salary_text", "s.currency", "s.min_amount", "s.max_amount", "s.negotiable"
    )


def parse_experience(t: Column) -> Column:
    """Normalised experience text -> struct<min_years, max_years> (see ``with_experience``)."""
    exact = rf"^(\d+) {YEAR_WORD}$"
    over = rf"^{OVER_WORD} (\d+) {YEAR_WORD}$"
    low = (
        F.when(t == NO_EXPERIENCE, 0)
        .when(t == UNDER_ONE_YEAR, 0)
        .when(t.rlike(exact), F.regexp_extract(t, exact, 1).cast("int"))
        .when(t.rlike(over), F.regexp_extract(t, over, 1).cast("int"))
    )
    high = (
        F.when(t == NO_EXPERIENCE, 0)
        .when(t == UNDER_ONE_YEAR, 1)
        .when(t.rlike(exact), F.regexp_extract(t, exact, 1).cast("int"))
    )
    return F.struct(low.cast("int").alias("min_years"), high.cast("int").alias("max_years"))


def with_experience(df: DataFrame, text: str, out: str = "e") -> DataFrame:
    """Add ``out``: the parsed experience of column ``text``, normalised once in its own column."""
    return df.withColumn("_t", _normalised(F.col(text))).withColumn(out, parse_experience(F.col("_t"))).drop("_t")


def experience_years(postings: DataFrame) -> DataFrame:
    exp_text = first_present(F.col("record"), EXPERIENCE_KEYS)
    texts = postings.select("posting_url", exp_text.alias("exp_text"))
    return with_experience(texts, "exp_text").select("posting_url", "exp_text", "e.min_years", "e.max_years")


def city_of(record: Column) -> Column:
    """City heading value in NFC without surrounding white space, else 'unknown'."""
    return F.coalesce(nfc(first_present(record, CITY_KEYS)), F.lit("unknown"))


def salary_facts(postings: DataFrame) -> DataFrame:
    """posting_url, city, and the VND midpoint where a full VND range is given."""
    texts = postings.select(
        "posting_url",
        city_of(F.col("record")).alias("city"),
        first_present(F.col("record"), SALARY_KEYS).alias("salary_text"),
    )
    s = F.col("s")
    full_vnd = (s["currency"] == "VND") & s["min_amount"].isNotNull() & s["max_amount"].isNotNull()
    return with_salary(texts, "salary_text").select(
        "posting_url", "city", F.when(full_vnd, (s["min_amount"] + s["max_amount"]) / 2).alias("mid_vnd")
    )


def salary_by_city(postings: DataFrame) -> DataFrame:
    return salary_facts(postings).groupBy("city").agg(
        F.count("*").alias("n_postings"),
        F.count("mid_vnd").alias("n_vnd_range"),
        F.avg("mid_vnd").cast("double").alias("avg_mid_vnd"),
    )


def salary_quantiles(postings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles of VND midpoints per city from mergeable quantile sketches.

    With ``accuracy`` A the rank error is at most n / A, and every returned
    value is one of the group's values.
    """
    facts = salary_facts(postings).where(F.col("mid_vnd").isNotNull())
    q = F.percentile_approx("mid_vnd", [0.25, 0.5, 0.75], accuracy)
    return facts.groupBy("city").agg(F.count("*").alias("n"), q.alias("q")).select(
        "city", "n", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75")
    )


def _skill_pattern(skill: str) -> str:
    # A skill name with no letter or digit right before or after it.
    return r"(?iu)(?<![\p{L}\p{N}])" + re.escape(skill) + r"(?![\p{L}\p{N}])"


def skill_text(record: Column) -> Column:
    """Description and requirement values present in the record, one per line."""
    return F.concat_ws("\n", *[record[k] for k in SKILL_TEXT_KEYS])


def skill_flags(text: Column, skills: tuple[str, ...] = SKILLS) -> Column:
    """array<string> of the skills occurring in ``text`` (a column, read once per skill)."""
    return F.array_compact(F.array(*[F.when(text.rlike(_skill_pattern(s)), F.lit(s)) for s in skills]))


def skill_counts(postings: DataFrame, skills: tuple[str, ...] = SKILLS) -> DataFrame:
    """Current postings asking for each skill, per skill found at least once."""
    texts = postings.select("posting_url", skill_text(F.col("record")).alias("text"))
    return (
        texts.select("posting_url", F.explode(skill_flags(F.col("text"), skills)).alias("skill"))
        .groupBy("skill")
        .agg(F.count("*").alias("n_postings"))
    )


def description_words(postings: DataFrame) -> DataFrame:
    """(posting_url, words): the description in NFC, lower-cased, split on white space."""
    desc = F.lower(nfc(first_present(F.col("record"), DESCRIPTION_KEYS)))
    words = F.filter(F.split(desc, r"(?U)" + WS + "+"), lambda w: w != "")
    return postings.select("posting_url", F.coalesce(words, F.array().cast("array<string>")).alias("words"))


def top_description_words(postings: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent description words with their counts (a top-k report)."""
    counts = (
        description_words(postings)
        .select(F.explode("words").alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("count_est"))
    )
    return counts.orderBy(F.col("count_est").desc(), F.col("word")).limit(k)
