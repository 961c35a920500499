SELECT code, name, sla_days FROM carriers
