SELECT record_no, owner.names[1] AS owner_name FROM property_records
