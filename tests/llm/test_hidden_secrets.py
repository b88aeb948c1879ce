"""Secrets that stand within other characters of their encoding.  All credentials are made up for the tests."""

import base64
import gzip
import lzma

import pytest

from kestrel.llm.secrets import find_secrets, layers_in

SECRET = "password = hunter2hunter2"


@pytest.mark.parametrize("before", ["", "a", "ab", "abc", "https://x.test/dl/", "https://x.test/a-b_c/d/", "Zz9+"])
@pytest.mark.parametrize("pack", [str.encode, lambda t: gzip.compress(t.encode()), lambda t: lzma.compress(t.encode())])
@pytest.mark.parametrize("encode", [base64.b64encode, base64.urlsafe_b64encode])
def test_an_encoded_secret_is_found_at_any_offset(before, pack, encode):
    code = encode(pack(SECRET)).decode()
    text = f"see {before}{code} for more"
    base, found = find_secrets(text)
    assert base == [] and len(found) >= 1
    first = text.index(code)
    assert any(kind == 0 and start <= first + 3 and end > first + len(code.rstrip("=")) - 4 for start, kind, end in found)


@pytest.mark.parametrize("escape", ["\\x70", "\\u{70}", "\\u" + "0070", "%70"])
def test_an_escaped_letter_hides_nothing(escape):
    text = escape + SECRET[1:]
    assert find_secrets(text)[1] == [(0, 0, len(text))]


def test_ordinary_text_has_no_layers():
    text = "internationalization/of-ordinary_words and https://site.test/some/longer/path-to_a/page " * 50
    assert list(layers_in(text)) == [] and find_secrets(text) == ([], [])
    assert find_secrets("x" * 200_000) == ([], [])
