import pytest

from triplake.operators.cleaning import QualityRules
from triplake.plans.settings import run_arguments


def test_document_sets_arguments_and_limits():
    made = run_arguments({"months": [2], "layers": {"gold": False}, "quarantine": True, "limits": {"total_amount": {"max": 9.5}}})
    assert made == {"months": [2], "run_gold": False, "quarantine": True, "rules": QualityRules(amount_max=9.5)}
    assert run_arguments({}) == {"rules": QualityRules()}


@pytest.mark.parametrize("document", [
    {"month": [1]}, {"layers": {"copper": True}}, {"limits": {"tip": {"max": 1}}}, {"limits": {"total_amount": {"most": 1}}},
    {"months": "1-5"}, {"validate": "no"}, {"layers": {"gold": 1}}, {"limits": {"total_amount": {"max": "9"}}}])
def test_mistakes_are_named(document):
    with pytest.raises(ValueError, match="month|copper|tip|most|validate|gold|total_amount"):
        run_arguments(document)
