SELECT file_id, record_no, field_no, field_value FROM export_values
