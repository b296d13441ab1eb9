"""Schedule feed analyses. They read bronze string columns and ignore unparseable values."""
