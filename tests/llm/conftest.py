import re

import pytest


@pytest.fixture
def without_python(plans):
    """Fail the test if any physical plan requires a Python worker."""
    yield
    assert plans and not [
        plan for plan in plans if re.search("Python|Pandas|InArrow", plan)
    ]
