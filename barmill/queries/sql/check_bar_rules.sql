SELECT * FROM rule_violations
