"""Made-up documents with everything that an operator has to put up with."""

import random

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, id string, row int, key int, "
          "units string, fingerprint string, vector double, `a.b` int")


def prose(rng: random.Random, words: int) -> str:
    """Sentences and lines of invented words."""
    out = []
    for i in range(words):
        out.append("".join(rng.choice("aeiounrstlkm") for _ in range(rng.randint(2, 9))))
        if i % 11 == 10:
            out[-1] += "."
        if i % 37 == 36:
            out[-1] += "\n"
    return " ".join(out)


def odd_texts() -> list[str | None]:
    rng = random.Random(3)
    passage, long_text = prose(rng, 90), prose(rng, 3000)
    texts = [prose(rng, rng.choice([3, 40, 200])) for _ in range(25)]
    return [
        None, "", " ", "\n\n", "a", "ß é 漢字 🙂 ▁x", "word " * 300, "ab" * 500, "é" * 301, "same line\n" * 9,
        "  two  spaces   three\t\ttabs \r\n end ", "\u00a0no\u2028break\x1cspace\x85", "<s>end</s> <|endoftext|>", "\x00zero\x00",
        long_text, long_text, long_text.replace("a", "e", 2), passage, *texts, texts[0], texts[1] + passage,
        passage + texts[2], texts[3] + "\n" + passage + "\n" + texts[4], texts[5].upper()]


def odd_documents(spark):
    """Odd texts with a null id, a repeated row, a repeated id, null columns and clashing column names."""
    rows = [(i, text, ("en", "de", None)[i % 3], "web", len(text or ""), "x", i, i, None, "f", 0.5, i)
            for i, text in enumerate(odd_texts())]
    rows += [rows[20], (None, *rows[21][1:]), (22, *rows[23][1:]), (99, "nothing else is known") + (None,) * 10]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def empty_documents(spark):
    return spark.createDataFrame([], SCHEMA)
