from riskspark.cli import main

raise SystemExit(main())
