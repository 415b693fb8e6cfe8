-- uses: attribute_violations
SELECT * FROM attribute_violations WHERE rule_id[2:]::INT > 5
