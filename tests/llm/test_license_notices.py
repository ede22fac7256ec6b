import random
import re

from odd_documents import empty_documents, odd_documents, odd_texts, prose

from tidemark.llm.license_notices import MAX_ERRORS, NOTICES, NoticeFinder, find_notices

FINDER = NoticeFinder(NOTICES)


def plain_places(text):
    """Words, and every exact place of every notice, by comparing all places."""
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    phrases = [(n.words, n.words.split()) for n in NOTICES]
    return len(words), sorted((at, name) for name, phrase in phrases for at in range(len(words)) if words[at:at + len(phrase)] == phrase)


def test_exact_places_equal_comparing_all_places(spark):
    rng = random.Random(2)
    texts = [*odd_texts(), "CC BY-NC, cc by nc by nc;cc-by-nc", "Under the MIT License.\nUnder  the (MIT) license? under the mit licenses",
             "é under the mit license é", "under the mit", "http://www.apache.org/licenses/LICENSE-2.0"]
    for _ in range(60):
        words = prose(rng, 30).split()
        for _ in range(3):
            words.insert(rng.randrange(30), rng.choice(NOTICES).words.title())
        texts.append(" ".join(words))
    for text in texts:
        n_words, matches = FINDER.find(text)
        assert (n_words, sorted((m[2], m[1]) for m in matches if m[4] == 0)) == plain_places(text), text
    docs = odd_documents(spark)
    found = find_notices(docs)
    assert found.count() == docs.count() and not found.where("size(matches) > 0").count()
    assert find_notices(empty_documents(spark)).count() == 0


def mistyped(rng, text, errors):
    for _ in range(errors):
        at = rng.randrange(1, len(text) - 1)
        text = text[:at] + rng.choice(["", "q", "q" + text[at]]) + text[at + 1:]
    return text


def test_mistyped_notices_are_found_where_they_stand():
    rng = random.Random(3)
    for _ in range(400):
        notice = rng.choice(NOTICES)
        errors = min(len(notice.words) // 10, MAX_ERRORS)
        before, after = prose(rng, 20).lower().split(), prose(rng, 20)
        typed = mistyped(rng, notice.words, errors)
        _, matches = FINDER.find(" ".join([*before, typed, after]))
        own = [m for m in matches if m[1] == notice.words]
        if set(notice.fixed.split()) <= set(typed.split()):
            assert own and own[0][2] == 20 and own[0][4] <= errors, typed
        else:
            assert not own


def test_words_that_tell_licences_apart_must_be_right():
    for text, label in (("under the mit licence", "mit"), ("GNU General Public Licence, version 3", "gpl-3"),
                        ("GNU General Public License, version 2", "gpl-2"), ("cc by nd", None), ("under the hat license", None)):
        assert {m[0] for m in FINDER.find(text)[1]} == ({label} if label else set()), text


def test_a_long_text_of_notices():
    _, matches = FINDER.find("Released under the MIT licence. Under the MIT License. " * 20_000)
    assert len(matches) == 40_000
