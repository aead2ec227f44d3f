"""Bulk character counts against regular expressions."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from vitrina.llm.letters import codes, letter_words
from vitrina.llm.toxicity import _disguised, _stretched

TEXTS = st.text(st.sampled_from("aAßİéЖ中1٣²*@$!_ \n") | st.characters(exclude_categories=["Cs"]), max_size=60)


@settings(deadline=None)  # the first call builds the tables
@given(TEXTS)
def test_words_are_the_runs_of_letters(text):
    letters = "".join(c if c.isalpha() else " " for c in text.lower())
    assert letter_words(text) == letters.split()


@settings(deadline=None)  # the first call builds the tables
@given(TEXTS)
def test_disguised_and_stretched_runs(text):
    plain = "".join("x" if c.isalpha() else "1" if c.isdecimal() or c in "*@$" else " " for c in text)
    assert _disguised(codes(text)) == len(re.findall("(?<=x)1+(?=x)", plain))
    assert _stretched(codes(text)) == len(re.findall(r"(.)\1{3,}", text))
