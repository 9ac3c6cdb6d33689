SELECT * FROM c_tickets
