import random
import unicodedata

from sluicebox.functions.text import has_control_characters, nfc
from tests.compare import evaluate


def test_nfc_composes_and_preserves_ligatures_case_and_nulls(spark):
    cases = {
        "café": "café",
        "Å": "Å",
        "한": "한",
        "ﬁ Né ": "ﬁ Né ",
        "é\x00é": "é\x00é",
        "plain": "plain",
        "": "",
        None: None,
    }
    assert evaluate(spark, nfc, cases) == cases


def test_nfc_matches_unicodedata_on_random_text(spark):
    rng = random.Random(1)
    alphabet = "aeoA ̧̣́̈각がक़Ω\U0001d15e"
    texts = [
        "".join(rng.choices(alphabet, k=length)) for length in [*range(300), 20_000]
    ]
    expected = {text: unicodedata.normalize("NFC", text) for text in texts}
    assert evaluate(spark, nfc, texts) == expected


def test_flags_control_characters_except_tab_and_line_breaks(spark):
    expected = {
        f"a{chr(code)}b": code < 32 and chr(code) not in "\t\n\r" for code in range(160)
    }
    assert evaluate(spark, has_control_characters, expected) == expected
