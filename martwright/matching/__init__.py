"""Entity resolution for customers and suppliers that exact natural keys treat as distinct."""
