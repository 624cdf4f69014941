"""Small documents that the tests build. All texts, people, numbers and
credentials in them are made up."""

from pyspark.sql import Row

ODD_TEXTS = [
    None, "", " \t\n ", "one", "Two words", "...!?", "don't STOP, it's <|endoftext|> now", "H\u0331a h\u0331a A\u030a",
    "été Été ÉTÉ naïve ß ẞ Ĳ", "日本語 のテキスト、です。", "🙂🙂 ok", "\u00a0no-break\u2003space\x1cunit\x0bend", "a" * 5_000,
    "word " * 20_000, "x y z\r\nx y z", "K Kelvin ſ long s",
    "ALİ, BİLGİ. İ! İI? (İ) İstanbul'da",
]


def documents(spark, texts, **columns):
    """``doc_id`` counts from 0; a clashing extra column must not matter."""
    rows = [Row(doc_id=i, text=t, shard="x", spans=1, score=None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, shard string, spans int, score string")


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}
