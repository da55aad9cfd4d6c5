"""Find known licence texts and notices by the digest of their normalised wording."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tablelens.llm.license_texts import LICENSE_TEXTS

#: Spellings and phrases that licences use for one another.
EQUIVALENT = {
    "licence": "license", "sublicence": "sublicense", "sub-license": "sublicense", "favour": "favor",
    "organisation": "organization", "owner": "holder", "non-commercial": "noncommercial",
    "merchantibility": "merchantability", "https:": "http:", "&": " and ",
}
#: Words after "copyright" that belong to licence terms, not to an owner's name.
_TERMS = r"(?i:holders?|owners?|notices?|licen[sc]es?|laws?|statements?|interests?|rights?|and|or|in|is|to|of|for)\b"
_MARK = r"(?:\([cC]\)|©|\d|[\[<{])"
#: An owner's statement at the start of a line, up to a reservation of rights.
_OWNER = (r"(?m)^[^\p{L}\p{N}\n]*(?:(?i:copyright)[ \t:,]*" + _MARK + r"|\([cC]\)[ \t]*(?:(?i:copyright)|\d|[\[<{])|©"
          r"|(?:Copyright|COPYRIGHT)[ \t:,]+(?:by[ \t]+)?(?!" + _TERMS + r")\p{Lu}).*?(?=(?i:all rights reserved)|$)")
#: Runs of lines are looked at where they open with as many words of a known wording.
_OPENING = 3


def normalised(text: Column) -> Column:
    """Lower-case words with single spaces, or line breaks between lines that have words.

    Owners' statements, marks and spelling variants are gone.
    """
    text = F.lower(F.regexp_replace(text, _OWNER, ""))
    for variant, usual in EQUIVALENT.items():
        text = F.replace(text, F.lit(variant), F.lit(usual))
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")
    return F.btrim(F.regexp_replace(text, r" ?\n[ \n]*", "\n"), F.lit(" \n"))


def license_digests(spark: SparkSession, texts: dict[str, list[str]] | DataFrame = LICENSE_TEXTS) -> DataFrame:
    """`(license, digest, length, opening)` of every known wording; a table has `license` and `wording`."""
    if isinstance(texts, dict):
        rows = [(name, wording) for name, wordings in texts.items() for wording in wordings]
        texts = spark.createDataFrame(rows, "license string, wording string")
    words = F.translate(normalised(F.col("wording")), "\n", " ")
    return (texts.select("license", words.alias("words")).where("words <> ''")
            .select("license", F.sha2("words", 256).alias("digest"), F.length("words").alias("length"),
                    F.substring_index("words", " ", _OPENING).alias("opening")).distinct())


def _runs(text: Column, known: DataFrame) -> tuple[Column, Column]:
    """The parts of a text, to be named `_parts`, and from them the runs that open like a known wording and are as long."""
    lengths: dict[str, set[int]] = {}
    openings = set()
    for opening, length in known.select("opening", "length").distinct().collect():
        openings.add(opening.replace(" ", "[ \n]"))
        lengths.setdefault(opening.split(" ")[0], set()).add(length)
    by_word = F.create_map(*(F.lit(x) for word, found in lengths.items() for x in (word, sorted(found)))).cast("map<string, array<int>>")
    # A part starts at each line that opens like a known wording, and reaches to the next such line.
    parts = F.split(text, rf"\n(?=(?:{'|'.join(sorted(openings))})(?:[ \n]|$))")

    def runs_from(part: Column, at: Column) -> Column:
        def run(length: Column) -> Column:
            # Each part has a character and a line break at least, so `length` parts are long enough.
            rest = F.array_join(F.slice(parts_of, at + 1, length), "\n")
            lines = F.substring(rest, F.lit(1), length)
            return F.struct(F.sha2(F.translate(lines, "\n", " "), 256).alias("digest"),
                            ((F.length(lines) == length) & F.substring(rest, length + 1, F.lit(1)).isin("", "\n")).alias("ends"),
                            (~F.contains(lines, F.lit("\n"))).alias("line"),
                            ((at == 0) & (length == F.length(text))).alias("whole"))
        return F.transform(F.element_at(by_word, F.regexp_extract(part, r"^[^ \n]+", 0)), run)

    parts_of = F.col("_parts")
    return parts, F.flatten(F.filter(F.transform(parts_of, runs_from), lambda runs: runs.isNotNull()))


def find_licenses(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`(id_col, license, whole_text, notices)` per document and licence found in it.

    A licence is found if the whole text equals a known wording once both are normalised, or if a
    line or a run of successive lines does, wherever the lines break. `notices` counts the lines
    that do, and the runs short of the whole text. Null, empty and unlicensed texts give no row.
    Rows that repeat an id are counted together; other columns are ignored. `known` comes from
    `license_digests`: a list of wordings kept by hand, small enough to send to every executor.
    """
    parts, runs = _runs(F.col("_text"), known)
    found = (docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("_id"), normalised(F.col(text_col)).alias("_text"))
             .select("_id", "_text", parts.alias("_parts")).select("_id", F.explode(runs).alias("_r"))
             .where("_r.ends").select("_id", "_r.*").join(F.broadcast(known.select("license", "digest").distinct()), "digest"))
    return (found.groupBy(F.col("_id").alias(id_col), "license")
            .agg(F.max("whole").alias("whole_text"), F.count_if(F.col("line") | ~F.col("whole")).alias("notices")))
