"""Staff analytics based on till sales and the employee master."""
