SELECT max(load_ts) FROM delivered_documents
