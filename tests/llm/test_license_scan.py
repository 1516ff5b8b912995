"""LSH banding retrieves every template at any offset, and exact containment rejects false positives."""

from __future__ import annotations

import pytest

from meterhouse.llm.license_scan import BandSettings, find_licenses
from meterhouse.llm.license_templates import TEMPLATES
from tests.llm.made_up import EDGE_CASE_TEXTS, TextGenerator, make_documents, table


def detect_licenses(spark, texts: list[str | None], **options) -> list[set[str]]:
    licenses_by_doc = [set() for _ in texts]
    for row in find_licenses(make_documents(spark, texts), **options).collect():
        licenses_by_doc[row.doc_id].add(row.license)
    return licenses_by_doc


def test_detects_every_template_at_every_window_offset(spark):
    generator = TextGenerator()
    cases = [
        (
            f"{generator.text(offset)}\n{template}\n{generator.text(offset % 3 * 10)}",
            {name},
        )
        for name, templates in TEMPLATES.items()
        for template in templates
        for offset in (0, *range(20, 20 + BandSettings().stride))
    ]
    assert detect_licenses(spark, [text for text, _ in cases]) == [
        expected for _, expected in cases
    ]


def test_tolerates_formatting_and_small_edits_but_ignores_near_misses(spark):
    generator = TextGenerator()
    cases = {
        "// LICENSED under the apache\n// license -- version 2.0": {"Apache-2.0"},
        TEMPLATES["MIT"][1].replace("person", "individual"): {"MIT"},
        f"{generator.text(40_000)} All rights reserved.": {"Proprietary"},
        f"Released under the MIT License. {generator.text(60)} Images: CC BY-SA 4.0": {
            "MIT",
            "CC-BY-SA-4.0",
        },
        f"All rights reserved. {TEMPLATES['MIT'][1].replace('person', 'individual')}": {
            "MIT",
            "Proprietary",
        },
        "She studied at MIT under the best teachers and got her driving license.": set(),
        "All rights were reserved for the GNU General Public.": set(),
        **dict.fromkeys(EDGE_CASE_TEXTS, set()),
    }
    assert detect_licenses(spark, list(cases)) == list(cases.values())


def test_custom_templates_with_two_rows_per_band(spark):
    options = {
        "templates": {"House": ["for use inside this house only"]},
        "settings": BandSettings(piece=4, rows=2),
    }
    texts = [
        f"{TextGenerator().text(33)} For use inside this house only!",
        "for use inside",
    ]
    assert detect_licenses(spark, texts, **options) == [{"House"}, set()]


def test_duplicate_rows_are_reported_once(spark):
    rows = [(1, "All rights reserved"), (1, "All rights reserved"), (None, "CC BY 4.0")]
    assert set(find_licenses(table(spark, rows)).collect()) == {
        (1, "Proprietary", 1, 0),
        (None, "CC-BY-4.0", 1, 0),
    }


@pytest.mark.parametrize("rows", [1, 2])
def test_band_count_is_minimal_for_target_collision_probability(rows):
    settings = BandSettings(rows=rows)
    miss_per_band = 1 - (1 / settings.window) ** rows
    assert (
        miss_per_band ** settings.bands(1)
        <= settings.miss_probability
        < miss_per_band ** (settings.bands(1) - 1)
    )


def test_rejects_template_shorter_than_shingle(spark):
    with pytest.raises(ValueError, match="templates need"):
        find_licenses(make_documents(spark, []), {"MIT": ["MIT License"]})
