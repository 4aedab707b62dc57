"""Small example jobs that each demonstrate one warehouse building block on the feeds."""
