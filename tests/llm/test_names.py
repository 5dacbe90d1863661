"""Personal names are found and replaced: recall on labelled rows. People and sentences are made up for the test."""

import itertools

from playloom.llm import pii
from playloom.llm.names import find_names, name_groups

GIVEN = "John James Robert David Mary Linda Jennifer Michael Susan Karen Daniel Nancy Lisa Paul Emily Kevin Laura Jason Carlos Pierre Svetlana Keanu Aisha".split()
SURNAMES = "Smith Brown Kennedy Baker O'Connor McCarthy Novak Lindqvist Fernandez Okafor".split()
FRAMES = ["Yesterday {} {} called the office.", "the report by {} {}, revised", "Please ask Mr. {} {} about it.", "My name is {} {} and I live here.", "{} {}"]
RUSSIAN = [("\u0418\u0432\u0430\u043d \u0438 \u041c\u0430\u0440\u0438\u044f \u0436\u0438\u0432\u0443\u0442 \u0442\u0430\u043c", ["\u0418\u0432\u0430\u043d", "\u041c\u0430\u0440\u0438\u044f"]),
           ("\u043f\u0438\u0441\u044c\u043c\u043e \u0434\u043b\u044f \u0418\u0432\u0430\u043d\u0430 \u041f\u0435\u0442\u0440\u043e\u0432\u0430", ["\u0418\u0432\u0430\u043d\u0430", "\u041f\u0435\u0442\u0440\u043e\u0432\u0430"])]
PLAIN = ["Will you mark it in May? Grace and hope.", "The Apache License of the United States", "On Monday The Old Bridge was closed."]


def labelled():
    return [(frame.format(g, s), [g, s]) for g, s, frame in itertools.product(GIVEN, SURNAMES, FRAMES)] + RUSSIAN


def test_recall_on_labelled_rows():
    found = [[text[a:b] for a, b in find_names(text)] for text, _ in labelled()]
    wanted = sum(len(names) for _, names in labelled())
    hits = sum(len(set(names) & set(got)) for (_, names), got in zip(labelled(), found))
    print(f"recall {hits / wanted:.3f} of {wanted} names")
    assert hits >= 0.93 * wanted
    assert [find_names(text) for text in PLAIN] == [[]] * len(PLAIN)


def test_surrogates_of_names_are_one_to_one():
    surrogates = pii.Surrogates(b"key of the test")
    names = {n for group in name_groups() for n in group} | set(GIVEN) | set(SURNAMES) | {"Xu", "Yi", "Zo"}
    assert len({surrogates.of("name", n) for n in names}) == len(names)


def test_full_names_are_replaced(spark):
    texts = ["Jennifer Smith wrote to David.", RUSSIAN[0][0], "John.Smith@mail.example.org"]
    rows = pii.replace_personal_data(spark.createDataFrame([(t,) for t in texts], "text string"), b"key").collect()
    assert not any(name in r.text for r in rows for name in ("Jennifer", "Smith", "David", *RUSSIAN[0][1]))
    assert sorted(len(r.entities) for r in rows) == [1, 2, 3]
