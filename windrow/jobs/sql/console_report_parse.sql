SELECT * FROM console_reports
