SELECT * FROM refresh_audit
