import random

import pytest

from profile_lake.llm.pseudonyms import FormatCipher, luhn_sum, pseudonymised, replaced, restored, restored_documents

# Made-up personal data of every format.
VALUES = [
    "4041894974608795", "4111 1111 1111 1111", "+1 (988) 555-2485", "555-12-1234", "2024-02-29", "31.12.1999",
    "12/31/1999", "a.b12@mail-1.example.com", "192.168.1.254", "DE89370400440532013000", "+49 30 1234567",
]


@pytest.mark.parametrize("size", [2, 3, 10, 97, 1000])
def test_permutation_leaves_nothing_in_place_and_can_be_undone(size):
    there, back = FormatCipher("key"), FormatCipher("key", back=True)
    found = [there.permute("x", i, size) for i in range(size)]
    assert sorted(found) == list(range(size))
    assert all(i != value for i, value in enumerate(found))
    assert [back.permute("x", value, size) for value in found] == list(range(size))


@pytest.mark.parametrize("value", VALUES)
def test_values_keep_their_format(value):
    text, places = replaced(f"see {value}, and {value}.", FormatCipher("key"))
    assert len(places) == 2 and value not in text
    new = text[4 : text.index(", and")]
    assert text == f"see {new}, and {new}."
    if "." not in value or "@" in value:
        assert [c.isdigit() for c in new] == [c.isdigit() for c in value]
    assert restored(text, places, FormatCipher("key", back=True)) == f"see {value}, and {value}."


@pytest.mark.parametrize(
    "value", [*VALUES, "4111111111111111", "3782 822463 10005", "DE89 3704 0044 0532 0130 00", "NO93 8601 1117 947"]
)
def test_numbers_beside_a_value_dont_hide_it(value):
    there, back = FormatCipher("key"), FormatCipher("key", back=True)
    alone = replaced(value, there)[0]
    for beside in ("7", "12", "123", "12/27", "90210", "2024 11", "12.5", "5500 0000 0000 0004", "212-555-0187"):
        for text in (f"{beside} {value}", f"{value} {beside}", f"{beside} {value} {beside}"):
            new, places = replaced(text, there)
            assert places and value not in new
            # How long a foreign phone number is can't be told, so what follows may count as a part of it.
            assert alone in new or value.startswith("+49")
            assert restored(new, places, back) == text


def test_card_numbers_have_one_pseudonym_whatever_stands_beside_them():
    rng = random.Random(2)
    there = FormatCipher("key")
    for _ in range(2000):
        body = f"4{rng.randrange(10**14):014d}"
        digits = body + str(-luhn_sum(body + "0") % 10)  # made up, with the right sum
        for card in (digits, " ".join(digits[i : i + 4] for i in range(0, 16, 4))):
            alone = replaced(card, there)[0]
            assert alone[:4] == card[:4] and alone != card
            for text in (f"2024 {card}", f"{card} 2024", f"12 {card} 12/27", f"{card} 123", f"0815 17 {card}"):
                assert replaced(text, there)[0] == text.replace(card, alone)


def test_rows_of_numbers_are_restored():
    # Made-up rows, in which some groups of digits are valid card numbers by chance.
    rng = random.Random(1)
    there, back = FormatCipher("k"), FormatCipher("k", back=True)
    for _ in range(3000):
        text = " ".join(str(rng.randrange(10 ** rng.choice([2, 3, 4, 4, 4, 5, 6, 16]))) for _ in range(rng.randrange(3, 30)))
        assert restored(*replaced(text, there), back) == text


def test_timestamps_hold_dates():
    new, places = replaced("at 2024-05-01T12:00:00Z", FormatCipher("key"))
    assert len(places) == 1 and "2024-05-01" not in new and new.endswith("T12:00:00Z")
    assert restored(new, places, FormatCipher("key", back=True)) == "at 2024-05-01T12:00:00Z"


def test_card_numbers_stay_valid_and_others_stay():
    assert luhn_sum(replaced("4041894974608795", FormatCipher("k"))[0]) % 10 == 0
    for text in ("4041894974608796", "2023-02-29", "1.2.3.4.5", "300.1.1.1", "version 4.0. of 12 pages", ""):
        assert replaced(text, FormatCipher("k")) == (text, [])


def test_table_keeps_its_columns(make_docs):
    docs = make_docs([(1, None, "a"), (1, "", "a"), (None, VALUES[0], None), (2, VALUES[0], "b")])
    rows = pseudonymised(docs, "key").collect()
    assert [len(row.places) for row in rows] == [0, 0, 1, 1]
    assert rows[2].text == rows[3].text != VALUES[0]
    assert pseudonymised(docs, "key").columns == [*docs.columns, "places"]
    assert pseudonymised(docs.limit(0), "key").count() == 0
    assert restored_documents(pseudonymised(docs, "key"), "key").collect() == docs.collect()
