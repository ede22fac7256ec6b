import re

from odd_documents import empty_documents, odd_documents

from tidemark.llm.repeated_spans import drop_repeated_lines, drop_repeated_sentences


def plain_lines(docs, window=3):
    """Go through all windows in order of id and place; drop those seen before."""
    first, gone = {}, {}
    for key, text in docs:
        written = [(i, line.strip()) for i, line in enumerate((text or "").split("\n")) if line.strip()]
        for at in range(len(written) - window + 1):
            part = written[at:at + window]
            if first.setdefault(tuple(line for _, line in part), (key, at)) != (key, at):
                gone.setdefault(key, set()).update(range(part[0][0], part[-1][0] + 1))
    return {key: "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone[key])
            if key in gone else text for key, text in docs}


def plain_sentences(docs, span=3, long_words=15):
    """Go through all runs in order of id and place; drop those seen before."""
    first, left = {}, {}
    for key, text in docs:
        cuts = [m.end() for m in re.finditer(r"\s+(?=\S)", text, re.ASCII)
                if "\n" in m[0] or text[:m.start()].endswith((".", "!", "?"))]
        units = [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)])]
        written, gone = [(i, u.strip()) for i, u in enumerate(units) if u.strip()], set()
        for at in range(len(written)):
            for k in range(1, min(span, len(written) - at) + 1):
                part = written[at:at + k]
                enough = k == span or sum(len(u.split()) for _, u in part) >= long_words
                if enough and first.setdefault(tuple(u for _, u in part), (key, at)) != (key, at):
                    gone.update(range(part[0][0], part[-1][0] + 1))
        left[key] = "".join(u for i, u in enumerate(units) if i not in gone)
    return left


def test_lines_equal_a_plain_pass(spark):
    docs = odd_documents(spark).where("doc_id is not null").dropDuplicates(["doc_id"]).cache()
    rows = drop_repeated_lines(docs).collect()
    texts = sorted((r.doc_id, r.text) for r in docs.collect() if r.text is not None)
    want = plain_lines(texts)
    assert len(rows) == docs.count()
    assert {r.doc_id: r.text for r in rows if r.text is not None} == want
    assert sum(r.lines_removed for r in rows) > 0
    for drop in (drop_repeated_lines, drop_repeated_sentences):
        assert drop(odd_documents(spark)).count() == odd_documents(spark).count()
        assert drop(empty_documents(spark)).count() == 0


def test_repeated_sentences_go_except_the_first(spark):
    passage = "One sentence is here. Another one follows it! Is a third one there? "
    long_one = " ".join(f"word{i}" for i in range(60)) + ". "
    rows = [(1, f"First text. {passage}Its end."), (2, f"Other start. {passage}Other end."), (3, "Is a third one there? No."),
            (4, f"Before. {long_one}After."), (5, f"{long_one}Alone."), (6, passage + passage), (7, None), (8, "")]
    got = {r.doc_id: (r.text, r.sentences_removed)
           for r in drop_repeated_sentences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("Other start. Other end.", 3), 3: (rows[2][1], 0), 4: (rows[3][1], 0),
                   5: ("Alone.", 1), 6: ("", 6), 7: (None, 0), 8: ("", 0)}
    assert not re.search("Another", got[2][0])


def test_sentences_equal_a_plain_pass(spark):
    docs = odd_documents(spark).where("doc_id is not null").dropDuplicates(["doc_id"]).cache()
    texts = sorted((r.doc_id, r.text) for r in docs.collect() if r.text is not None)
    for long_words in (5, 15, 30):
        rows = drop_repeated_sentences(docs, long_words=long_words).collect()
        assert {r.doc_id: r.text for r in rows if r.text is not None} == plain_sentences(texts, long_words=long_words)


def test_a_passage_cut_in_mid_sentence_loses_its_whole_sentences(spark):
    def words(name, n):
        return " ".join(f"{name}{i}" for i in range(n))

    whole = words("whole", 18) + ". "
    passage = f"{words('head', 20)}. {whole}{words('tail', 20)}"
    rows = [(1, f"One says {passage} at first. Thanks for reading."), (2, f"Two writes {passage} later. Thanks for reading.")]
    got = drop_repeated_sentences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == {1: rows[0][1], 2: rows[1][1].replace(whole, "")}


def test_white_space_around_a_unit_does_not_matter(spark):
    passage = "One sentence is here. Another one follows it! Is a third one there?"
    rows = [(1, f"{passage} Then more."), (2, f"Second.\n{passage}\nThen other things."), (3, f"Third. {passage}"),
            (4, f"Fourth. {passage}\r\n\tThen the end.")]
    got = drop_repeated_sentences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == {
        1: rows[0][1], 2: "Second.\nThen other things.", 3: "Third. ", 4: "Fourth. Then the end."}
    rows = [(1, "a\nb\nc\nd"), (2, "x\na\t\nb\r\n\u00a0c\ny")]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == {1: rows[0][1], 2: "x\ny"}


def test_sentences_may_be_far_apart(spark):
    same = "One two three four five six seven eight. "
    more = "Nine ten eleven twelve thirteen fourteen fifteen sixteen. "
    wide = [" " * 40, "\n" * 30, " " * 9 + "\n" + " " * 20_000]
    texts = [(i, f"{same}{gap}{more}{gap}Only text {i} has this at its end, with more than enough words to be told apart.")
             for i, gap in enumerate(wide)] + [(9, "\n" * 100_000 + "x")]
    rows = drop_repeated_sentences(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in rows} == plain_sentences(texts)
    assert [r.sentences_removed for r in sorted(rows, key=lambda r: r.doc_id)] == [0, 2, 2, 0]
