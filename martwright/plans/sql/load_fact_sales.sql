SELECT * FROM $staged_facts
