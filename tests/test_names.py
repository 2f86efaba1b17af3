from tallyhouse.quality.names import find_name_variants
from tests.building import at
from tests.comparing import assert_rows


def test_name_matching_normalizes_case_padding_and_unicode_form_but_not_accents(build):
    composed, decomposed = "\u00e9va", "e\u0301va"
    actors = ["ann", "ann", "ANN", "ann ", composed, decomposed, "eva", "o/a"]
    pushes = [
        (at("10:00", number), actor, "O/A", "", 1)
        for number, actor in enumerate(actors)
    ]
    expected = [
        ("actor", "ann", 2, "ann", 3),
        ("actor", "ANN", 1, "ann", 3),
        ("actor", "ann ", 1, "ann", 3),
        ("actor", composed, 1, decomposed, 2),
        ("actor", decomposed, 1, decomposed, 2),
    ]
    assert_rows(find_name_variants(build.facts(pushes)), expected)
