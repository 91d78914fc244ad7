SELECT * FROM export_headers
