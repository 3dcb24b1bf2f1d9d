"""Notices of further licences, in sentences made up for the test, and texts that only use their words."""

from larder.llm import licenses

NAMED = {
    "EPL-2.0": "This program is made available under the terms of the Eclipse Public License 2.0, see the file beside it.",
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0. See the accompanying file.",
    "CC0-1.0": "The data set is released under the CC0 1.0 Universal dedication by its authors.",
    "ISC": "You may use this module under the ISC license, which is short.",
    "Zlib": "The reader is published under the zlib license and may be changed freely.",
    "Unlicense": "All of it is given away under the Unlicense, without conditions.",
}
OTHER = [
    "The eclipse was seen by the public; a boost for the town, under the terms of the council.",
    "Distributed under the Boost Software License, Version 2.0, which does not exist.",
    "This program is made available under the terms of the Eclipse Public License 1.0.",
    "Files are compressed with zlib under the hood, and a license is needed to drive.",
]


def test_further_licenses_are_named(spark):
    docs = list(enumerate([*NAMED.values(), *OTHER]))
    found = licenses.license_notices(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == list(enumerate(NAMED))
