"""The most common function words of English, German, French and Spanish."""

_BY_LANGUAGE = {
    "en": """a an and are as at be been but by for from had has have he in is it its not of on or
        she that the their they this to was we were which will with you""",
    "de": """als an auch auf aus bei das dass dem den der des die ein eine einer er es für hat im in
        ist mit nach nicht sich sie sind und von war werden wird zu""",
    "fr": """à au aux avec ce dans de des du elle en est et il la le les mais ne nous par pas plus
        pour que qui se son sont sur un une vous""",
    "es": """al como con de del el en es ha la las le lo los más no para pero por que se su sus un
        una y""",
}

STOP_WORDS = frozenset(
    word for words in _BY_LANGUAGE.values() for word in words.split()
)
