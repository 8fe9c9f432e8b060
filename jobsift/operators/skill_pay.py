"""What postings pay more or less for each technical skill, city and experience held equal.

Pay is explained by a linear model with a constant, one input per skill, one per city, the
years of experience asked for, and whether any are named. It minimises the squared errors
plus the squared coefficients, the constant's left out.

A city's coefficient follows from the others and the sums over its postings alone. Put
into the equations, it leaves a system as small as the list of skills, however many cities
there are. Spark adds up its products; the driver solves it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.functions.text import nfc
from jobsift.operators.postings import SKILLS, skill_flags

SKILL_PAY = "skill string, n_postings bigint, extra_pay_vnd double"


def _product_sums(rows: DataFrame, weight: Column) -> dict[tuple[str, str], float]:
    """The sum of ``weight`` times the product of every two of a row's ``inputs`` (name -> value).

    There are only as many sums as pairs of names.
    """
    pairs = rows.select(weight.alias("weight"), "inputs", F.explode("inputs").alias("a", "x")).select("weight", "a", "x", F.explode("inputs").alias("b", "y"))
    sums = pairs.groupBy("a", "b").agg(F.sum(F.col("weight") * F.col("x") * F.col("y")).alias("total"))
    return {(r["a"], r["b"]): r["total"] for r in sums.collect()}


def _inputs(flat: DataFrame, skills: tuple[str, ...]) -> DataFrame:
    """(city, inputs) of each posting with a full VND range; inputs that are 0 are left out."""
    paid = flat.where("currency = 'VND' and min_amount is not null and max_amount is not null")
    found = paid.select(
        nfc(F.col("city")).alias("city"), "min_years", ((F.col("min_amount") + F.col("max_amount")) / 2).alias("pay"), F.concat_ws("\n", "description", "requirements").alias("text")
    )
    one = F.lit(1.0)
    numbers = F.array(
        F.struct(F.lit("constant").alias("name"), one.alias("value")),
        F.struct(F.lit("pay").alias("name"), F.col("pay").alias("value")),
        F.struct(F.lit("years").alias("name"), F.coalesce(F.col("min_years").cast("double"), F.lit(0.0)).alias("value")),
        F.struct(F.lit("no years").alias("name"), F.col("min_years").isNull().cast("double").alias("value")),
    )
    flags = F.transform(skill_flags(F.col("text"), skills), lambda s: F.struct(F.concat(F.lit("skill "), s).alias("name"), one.alias("value")))
    return found.select("city", F.map_from_entries(F.filter(F.concat(numbers, flags), lambda e: e["value"] != 0)).alias("inputs"))


def skill_pay(flat: DataFrame, skills: tuple[str, ...] = SKILLS) -> DataFrame:
    """(skill, n_postings, extra_pay_vnd) for each skill that a posting with a full VND range asks for.

    ``flat`` is the postings table. Postings without a city share one; without any postings
    there are no rows.
    """
    rows = _inputs(flat, skills).persist()
    products = _product_sums(rows, F.lit(1.0))
    sums = rows.select("city", F.explode("inputs").alias("name", "value")).groupBy("city", "name").agg(F.sum("value").alias("value"))
    # At most one entry for each input of the model.
    cities = sums.groupBy("city").agg(F.map_from_entries(F.collect_list(F.struct("name", "value"))).alias("inputs"))
    by_city = _product_sums(cities, 1 / (F.col("inputs")["constant"] + 1))
    rows.unpersist()
    names = sorted({a for a, _ in products} - {"pay"})
    left = lambda a, b: products.get((a, b), 0.0) - by_city.get((a, b), 0.0)
    matrix = np.array([[left(a, b) + (a == b != "constant") for b in names] for a in names])
    found = dict(zip(names, np.linalg.solve(matrix, [left(a, "pay") for a in names]))) if names else {}
    wanted = [s for s in skills if f"skill {s}" in found]
    counts = {s: int(products[f"skill {s}", "constant"]) for s in wanted}
    return flat.sparkSession.createDataFrame([(s, counts[s], float(found[f"skill {s}"])) for s in wanted], SKILL_PAY)
