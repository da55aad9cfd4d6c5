"""Language identification on made-up languages whose words differ in their letters."""

import random

import pytest
from pyspark.sql import functions as F

from tablelens.llm.language_id import language_of, learn_languages

LETTERS = {"aa": "aeioulmn", "bb": "bdgkprtz", "cc": "жшщюяиеа", "dd": "aebdglmu", "ee": "éèàùtrsn", "ff": "ñóáíjlmc"}


def text(rng, lang):
    return " ".join("".join(rng.choice(LETTERS[lang]) for _ in range(rng.randint(3, 9))) for _ in range(rng.randint(10, 60)))


@pytest.mark.parametrize("count", [2, 6])
def test_held_out_texts_get_their_language(spark, count):
    rng = random.Random(count)
    rows = [(text(rng, lang), lang, i % 2) for lang in list(LETTERS)[:count] for i in range(60)]
    table = spark.createDataFrame(rows + [(None, "aa", 0), ("aaa", None, 0)], "text string, lang string, held_out int")
    model = learn_languages(table.where("held_out = 0"))
    judged = table.where("held_out = 1").select("lang", language_of(F.col("text"), model).alias("p"))
    assert judged.where("lang = p.lang").count() >= 0.95 * 30 * count


def test_texts_without_a_letter_have_no_language(spark):
    model = learn_languages(spark.createDataFrame([("the river", "en"), ("der Fluss", "de")], "text string, lang string"))
    odd = [None, "", " \n", "12, 34", "½ ²", "Ⅷ ③", "😀 — …"]
    got = spark.createDataFrame([(t,) for t in odd], "text string").select(language_of(F.col("text"), model).alias("p")).select("p.*").collect()
    assert {(r.lang, r.score) for r in got} == {("und", 0.0)}
    assert spark.createDataFrame([("½ ñ",)], "text string").select(language_of(F.col("text"), model)["lang"]).first()[0] != "und"
