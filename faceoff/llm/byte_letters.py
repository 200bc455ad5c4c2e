"""The letters in which byte-level vocabularies write bytes."""

# A range of letters for patterns: Latin letters that lower-casing keeps single and that have no decomposed form to normalise.
LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u017f"

# Visible Latin-1 characters stand for the byte of their number, characters from 256 on for the other bytes.
VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_LETTERS = "".join(chr(byte if byte in VISIBLE else 256 + sum(b not in VISIBLE for b in range(byte))) for byte in range(256))
