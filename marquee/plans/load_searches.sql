SELECT * FROM c_searches
