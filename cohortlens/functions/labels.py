"""SQL expressions that derive the label from ``placement_status``."""

from cohortlens.fields import NOT_PLACED, PLACED

# The training label: 1 or 0 for a confirmed outcome, null for any other status.
LABEL_EXPR = (
    f"CASE placement_status WHEN '{PLACED}' THEN 1 WHEN '{NOT_PLACED}' THEN 0 END"
)
IS_LABELLED = f"placement_status IN ('{PLACED}', '{NOT_PLACED}')"
IS_UNLABELLED = f"(placement_status IS NULL OR NOT {IS_LABELLED})"
IS_PLACED = f"placement_status = '{PLACED}'"

# Exploratory reports ignore case and surrounding spaces, and treat any other status as not placed.
IS_PLACED_NORMALIZED = "(lower(trim(placement_status)) <=> 'placed')"
