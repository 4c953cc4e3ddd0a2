SELECT ticker FROM $label_coverage WHERE is_eligible
