SELECT * FROM leads
